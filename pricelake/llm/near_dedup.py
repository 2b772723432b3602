"""Near-duplicate documents by MinHash with tensored banding.

Similar shingle sets share many MinHash values. A table key combines several values, and many tables are needed to
miss no similar pair. Instead of drawing new values for each table, two small collections of value pairs are drawn,
and each table's key joins one pair from either collection: ``m * m`` tables cost only ``4 * m`` hash functions.

Documents that meet in a table are candidates. They are not compared with each other but with one leader per table,
the text whose values most others share, so the work grows with a group's size and not with its square. Two texts
that differ from their leader in unrelated ways are never closer to each other than to the leader. A text that
misses its leader is therefore compared only with texts that share some of its differences, found by the rarest ones.
All comparisons use full shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.components import components
from pricelake.llm.frames import add_text_columns, stored
from pricelake.llm.shingle_sets import min_hashes, mix, shingle_set
from pricelake.operators.skew import broadcast_if_small

#: Chance that a collection has no pair of values in common for two sets just at the threshold.
MISS = 1.5e-4


def _set_hash(members: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(members)) ^ np.uint64(len(members))).view(np.int64))


def _sketch_documents(docs: DataFrame, shingle: int, pairs: int) -> DataFrame:
    """doc_id, text_key, n (set size), node (hash of the whole set) and the value pairs of both collections."""

    def compute(texts):
        rows = []
        for text in texts:
            members = shingle_set(text, shingle)
            if not len(members):
                rows.append((0, None, None))
                continue
            values = min_hashes(members, 4 * pairs)
            rows.append((len(members), _set_hash(members), mix(values[::2] ^ mix(values[1::2])).view(np.int64)))
        return [list(c) for c in zip(*rows, strict=True)] if rows else [[], [], []]

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return add_text_columns(keyed, "text", lambda: compute, "n bigint, node bigint, pairs array<bigint>", ["doc_id", "text_key"])


def _led_tables(nodes: DataFrame, pairs: int) -> DataFrame:
    """(lead, node): every node with the leader of each table in which it meets others."""
    values = nodes.select("node", F.posexplode("pairs").alias("i", "x"))
    common = values.groupBy("i", "x").agg(F.count("*").alias("sharing")).filter("sharing > 1")
    central = values.join(common, ["i", "x"]).groupBy("node").agg(F.sum("sharing").alias("sharing"))
    # Nodes that share no value meet nobody.
    tables = nodes.join(central, "node").select("node", "sharing", "pairs", F.posexplode(F.slice("pairs", 1, pairs)).alias("i", "x"))
    tables = tables.select("node", "sharing", "i", "x", F.posexplode(F.slice("pairs", pairs + 1, pairs)).alias("j", "y"))
    tables = stored(tables.select(F.xxhash64("i", "j", "x", "y").alias("key"), "node", "sharing"), "tables")
    leaders = tables.groupBy("key").agg(F.max(F.struct("sharing", "node")).alias("best"), F.count("*").alias("size"))
    leaders = leaders.filter("size > 1").select("key", F.col("best.node").alias("lead"))
    return tables.join(leaders, "key").filter("node <> lead").select("lead", "node").distinct()


def _differences(docs: DataFrame, nodes: DataFrame, led: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``led`` with apart (shingles that only one of the two has), weight (how far apart they are) and slack.

    Two sets are similar enough if their weight is at most the slack.
    """
    wanted = led.select(F.explode(F.array("lead", "node")).alias("node")).distinct().join(nodes.select("node", "doc_id"), "node")

    def compute(texts):
        sets = [shingle_set(t, shingle) for t in texts]
        return [[s.view(np.int64) for s in sets], [_set_hash(s) if len(s) else None for s in sets]]

    texts = docs.select("doc_id", "text").join(broadcast_if_small(wanted.checkpoint()), "doc_id")
    sets = add_text_columns(texts, "text", lambda: compute, "members array<bigint>, own bigint", ["node"])
    # Other texts may bear the same doc_id, and the same text may stand in several rows.
    sets = stored(sets.filter("node = own").drop("own").dropDuplicates(["node"]), "shingle-sets")
    both = led.join(sets, "node").join(sets.select(F.col("node").alias("lead"), F.col("members").alias("led_by")), "lead")
    both = both.select("lead", "node", F.size("led_by").alias("size"), F.array_except("members", "led_by").alias("more"), F.array_except("led_by", "members").alias("less"))
    weight = percent * F.size("more").cast("long") + 100 * F.size("less").cast("long")
    return both.select("lead", "node", F.concat("more", "less").alias("apart"), weight.alias("weight"), ((100 - percent) * F.col("size").cast("long")).alias("slack"))


def _sharing_differences(rows: DataFrame, percent: int) -> DataFrame:
    """(lead, a, b): nodes of one leader, from different groups, that may share enough of their differences from it.

    With s common differences, two nodes are similar enough if ``(100 + percent) * s >= weights of both - slack``. All
    differences are listed by rarity. From the first one that two nodes have in common, both lists must go on for as
    long as s asks, so most chance meetings end in the join.
    """
    marks = rows.select("lead", "node", F.explode("apart").alias("mark"))
    shared = marks.groupBy("lead", "mark").agg(F.count("*").alias("sharing")).filter("sharing > 1")
    listed = marks.join(shared, ["lead", "mark"]).groupBy("lead", "node").agg(F.sort_array(F.collect_list(F.struct("sharing", "mark"))).alias("marks"))
    listed = rows.select("lead", "node", "own", "main", "weight", "slack").join(listed, ["lead", "node"])
    # What the other node must weigh at least: more than the slack if this one is similar to the leader.
    other = F.when(F.col("weight") > F.col("slack"), F.lit(percent)).otherwise(F.col("slack") + 1)
    keep = (F.size("marks") - F.ceil((F.col("weight") + other - F.col("slack")) / (100 + percent)) + 1).cast("int")
    listed = listed.filter(keep > 0).select("*", F.size("marks").alias("size"), F.posexplode(F.slice("marks", F.lit(1), keep)).alias("place", "m"))
    listed = listed.select("lead", "node", "own", "main", "weight", "slack", F.col("m.mark").alias("mark"), (F.col("size") - F.col("place")).alias("left"))
    p, q = listed.filter("own <> main").alias("p"), listed.alias("q")
    enough = (100 + percent) * F.least("p.left", "q.left") >= F.col("p.weight") + F.col("q.weight") - F.col("p.slack")
    once = (F.col("q.own") == F.col("q.main")) | (F.col("p.node") < F.col("q.node"))
    pairs = p.join(q, (F.col("p.lead") == F.col("q.lead")) & (F.col("p.mark") == F.col("q.mark")) & (F.col("p.own") != F.col("q.own")) & once & enough)
    return pairs.select("p.lead", F.col("p.node").alias("a"), F.col("q.node").alias("b"))


def _links_past_leaders(compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """(a, b): groups that are linked by two nodes of one leader, at least one of which is not similar to it."""
    of = lambda who: groups.select(F.col("node").alias(who), F.col("component").alias(f"{who}_group"))
    grouped = compared.join(of("node"), "node", "left").join(of("lead"), "lead", "left")
    grouped = grouped.select(*compared.columns, F.coalesce("node_group", "node").alias("own"), F.coalesce("lead_group", "lead").alias("main"))
    open_leads = grouped.filter("own <> main").select("lead").distinct()
    rows = stored(grouped.join(open_leads, "lead", "left_semi"), "open-tables")

    pairs = _sharing_differences(rows, percent).distinct()
    side = lambda who: rows.select("lead", F.col("node").alias(who), F.struct("apart", "weight", "slack", "own").alias(f"{who}_row"))
    found = pairs.join(side("a"), ["lead", "a"]).join(side("b"), ["lead", "b"])
    common = F.size(F.array_intersect("a_row.apart", "b_row.apart"))
    found = found.filter((100 + percent) * common >= F.col("a_row.weight") + F.col("b_row.weight") - F.col("a_row.slack"))
    return found.select(F.col("a_row.own").alias("a"), F.col("b_row.own").alias("b"))


def _grouped_documents(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """doc_id, text_key, n and group of every row; rows without words or doc_id have no group."""
    pairs = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** 2))
    marked = stored(_sketch_documents(docs, shingle, pairs), "sketches")
    named = marked.filter("node is not null and doc_id is not null")
    nodes = stored(named.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("pairs").alias("pairs")), "nodes")

    led = _led_tables(nodes, pairs).checkpoint()
    compared = stored(_differences(docs, nodes, led, shingle, percent), "compared")
    groups = components(compared.filter("weight <= slack").select(F.col("lead").alias("a"), F.col("node").alias("b")))
    bridges = components(_links_past_leaders(compared, groups, percent))
    groups = nodes.select("node").join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("inner"))
    groups = groups.join(bridges.select(F.col("node").alias("inner"), "component"), "inner", "left")
    groups = groups.select("node", F.coalesce("component", "inner").alias("group"))
    return marked.join(groups, "node", "left").select("doc_id", "text_key", "n", F.when(F.col("doc_id").isNotNull(), F.col("group")).alias("group"))


def link_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Two documents are linked if ``100 * common shingles >= percent * shingles of either``. ``component_id`` is the
    least doc_id that links lead to, and ``kept`` marks the row that bears it. Texts without words link to nothing.
    Texts shorter than a shingle count as one. Rows without doc_id cannot be named: they stay apart and are kept.
    Rows that repeat a doc_id are judged by their own text each.
    """
    grouped = _grouped_documents(docs, shingle, percent)
    least = grouped.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    component = F.coalesce("least", "doc_id")
    return grouped.join(least, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near copies in ``docs``, the one with the least doc_id, with its columns unchanged.

    Rows that repeat both doc_id and text count once; different texts with one doc_id are judged each by itself. Rows
    without doc_id all stay.
    """
    grouped = stored(_grouped_documents(docs, shingle, percent).filter("group is not null"), "groups")
    first = grouped.groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    copies = grouped.join(first, "group").filter(F.struct("doc_id", "text_key") != F.col("first"))
    copies = copies.select(F.col("doc_id").alias("__copy"), F.col("text_key").alias("__copy_key")).distinct()
    keyed = docs.withColumn("__key", F.xxhash64("text"))
    rest = keyed.join(broadcast_if_small(copies.checkpoint()), (F.col("doc_id") == F.col("__copy")) & (F.col("__key") == F.col("__copy_key")), "left_anti")
    named = rest.filter("doc_id is not null").dropDuplicates(["doc_id", "__key"])
    return named.unionByName(rest.filter("doc_id is null")).drop("__key")
