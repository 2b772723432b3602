"""Hard negatives: rows of another class that are nearly, but not too nearly, as similar to an anchor as its positives are.

Each positive of an anchor opens a window of scores, from a share of its own score up to a larger share. Windows overlap, so
they are not searched one by one. Their upper limits split all scores into disjoint slots, and one pass over the rows keeps the
best few per slot, which combine over any split of the rows. Slots in descending order then answer every window: the best
under an upper limit are the first ones of the slots from that limit down, and those under the window's lower limit fall away.

Anchors and rows meet in blocks of bounded size, each block pair in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vector components of all rows, and of all anchors, that meet in one task.
BLOCK_COMPONENTS = 1 << 21
#: Scores held at once.
SCORES = 1 << 22


def _coded(vectors: DataFrame) -> DataFrame:
    """vec_id, label, size and code (components as ``floor(256 * x)``) of the rows that take part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vector in batch.column(2):
                values = np.floor(256 * np.array(vector.as_py(), np.float64))  # NULL becomes NaN
                fits = len(values) and np.isfinite(values).all()
                if fits and np.abs(values).max() >= 2**63:
                    raise OverflowError("vector components must stay below 2**55")
                small = fits and np.abs(values).max() < 2**31
                rows.append(values.astype("<i4" if small else "<i8").tobytes() if fits else None)
            sizes = batch.column(2).value_lengths()
            columns = [batch.column(0), batch.column(1), sizes, pa.array(rows, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "size", "code"])

    known = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), "embedding")
    known = known.dropna().mapInArrow(run, "vec_id bigint, label bigint, size int, code binary")
    return known.filter("code is not null").distinct().withColumn("own", F.xxhash64("vec_id", "label", "code"))


def _vectors(table: pa.Table) -> np.ndarray:
    """Codes as exact integers: as floats where all products and their sums stay exact, else as Python's own."""
    codes = [np.frombuffer(c, "<i4" if len(c) == 4 * n else "<i8") for c, n in zip(table["code"].to_pylist(), table["size"].to_pylist(), strict=True)]
    codes = np.stack(codes)
    return codes.astype(np.float64 if np.abs(codes).max() ** 2.0 * codes.shape[1] < 2**53 else object)


def _first(order: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` places in ``order`` with the highest scores; earlier places win ties."""
    if len(order) > most:
        least = np.partition(scores[order], len(order) - most)[len(order) - most]
        order = order[scores[order] >= least]
    return order[np.argsort(-scores[order], kind="stable")][:most]


def _meet(rows: DataFrame, anchors: DataFrame, pick: Callable[[np.ndarray, dict, dict], Iterator[tuple]]) -> DataFrame:
    """(own, slot, vec_id, score) of what ``pick`` finds among the rows of a block for each anchor.

    ``pick`` gets an anchor's scores against the rows (in order of vec_id), the anchor and the rows' columns, and returns
    (slot, places) pairs.
    """
    components = lambda df: df.agg(F.sum("size")).first()[0] or 0
    shards, parts = (max(1, math.ceil(components(df) / BLOCK_COMPONENTS)) for df in (rows, anchors))
    number = lambda n: F.pmod("own", F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    rows = rows.withColumn("shard", number(shards)).withColumn("part", every(parts))
    anchors = anchors.withColumn("part", number(parts)).withColumn("shard", every(shards))

    def run(table: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[pa.Table] = []
        schema = pa.schema([(n, pa.int64()) for n in ("own", "slot", "vec_id", "score")])
        if len(table) and len(asked):
            table = table.sort_by("vec_id")
            known = {n: table[n].to_numpy() for n in ("vec_id", "label")}
            vectors, wanted = _vectors(table), _vectors(asked)
            step = max(1, SCORES // len(table))
            for start in range(0, len(asked), step):
                scores = wanted[start : start + step] @ vectors.T
                for score, anchor in zip(scores, asked.slice(start, step).drop_columns("code").to_pylist(), strict=True):
                    for slot, places in pick(score, anchor, known):
                        found = [[anchor["own"]] * len(places), [slot] * len(places), known["vec_id"][places], [int(s) for s in score[places]]]
                        out.append(pa.table([pa.array(c, pa.int64()) for c in found], schema=schema))
        return pa.concat_tables(out) if out else schema.empty_table()

    key = ["size", "shard", "part"]
    return rows.groupBy(*key).cogroup(anchors.groupBy(*key)).applyInArrow(run, "own bigint, slot bigint, vec_id bigint, score bigint")


def _best(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("own", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and each of its positives, the ``negatives`` best rows of another label in the positive's window.

    Both tables have vec_id, label and embedding. A score is the inner product of components taken as ``floor(256 * x)``;
    ties go to the smaller vec_id. An anchor's positives are the ``positives`` best rows with its label and another vec_id.
    A negative's score lies between ``low`` and ``high`` percent of the positive's. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows without vec_id, label or components, or with a component that is NULL or not finite, take no part. Only vectors of
    equal length are compared. Repeated rows count once. Scores that do not fit 64 bits fail the job.
    """
    rows, asked = _coded(vectors).checkpoint(), _coded(anchors).checkpoint()

    def same_label(score, anchor, known):
        yield 0, _first(np.flatnonzero((known["label"] == anchor["label"]) & (known["vec_id"] != anchor["vec_id"])), score, positives)

    near = _best(_meet(rows, asked, same_label).distinct(), positives).select("own", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Whole scores s with low * p <= 100 * s <= high * p; only positive scores and 0 leave any.
    share = lambda percent: F.lit(percent).cast("decimal(3,0)") * F.col("positive_score").cast("decimal(19,0)")
    near = near.filter("positive_score >= 0").withColumn("top", F.floor(share(high) / 100).cast("bigint"))
    near = near.withColumn("bottom", F.ceil(share(low) / 100).cast("bigint")).filter("bottom <= top").checkpoint()
    limits = near.groupBy("own").agg(F.array_sort(F.collect_set("top")).alias("tops"), F.min("bottom").alias("bottom"))

    def by_slot(score, anchor, known):
        tops = np.array(anchor["tops"])
        inside = np.flatnonzero((known["label"] != anchor["label"]) & (score >= anchor["bottom"]) & (score <= tops[-1]))
        slots = np.searchsorted(tops, score[inside].astype(np.int64))
        for slot in np.unique(slots):
            yield tops[slot], _first(inside[slots == slot], score, negatives)

    # A slot is named by its upper limit, so the slots of a window are those up to the window's own.
    slots = _best(_meet(rows, asked.join(limits, "own"), by_slot).distinct(), negatives)
    falling = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id", "slot"))).alias("falling")
    answers = near.join(slots.groupBy("own").agg(falling), "own").join(asked.select("own", F.col("vec_id").alias("anchor_id")), "own")
    first = F.slice(F.filter("falling", lambda x: x["slot"] <= F.col("top")), 1, negatives)
    answers = answers.select("*", F.posexplode(F.filter(first, lambda x: -x["minus"] >= F.col("bottom"))).alias("place", "negative"))
    return answers.select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        "positive_score", (-F.col("negative.minus")).alias("negative_score"),
    )
