"""Logged chats rendered for training, without snapshots of chats that went on, with DataFrame operations only.

Services often log a chat again after every turn, so most logged conversations are prefixes of longer ones. Every turn
gets a hash of its place, role and text; the exclusive or of a conversation's first k hashes identifies its first k
turns. A conversation whose own hash is also that of a longer one's prefix is dropped, and of equal ones the one with
the least conv_id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns rendered into one row. Longer conversations continue in further rows.
PART_TURNS = 512


def _placed(turns: DataFrame) -> DataFrame:
    """Adds ``place``, the rank of a turn in its conversation, counted per range of turn numbers and then offset."""
    turns = turns.select("conv_id", "turn", "role", "text").filter("conv_id is not null").distinct()
    turns = turns.withColumn("range", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(2**62))))
    sizes = turns.groupBy("conv_id", "range").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("conv_id", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("conv_id", "range").orderBy("turn", "role", "text")
    return turns.withColumn("place", F.row_number().over(inside)).join(sizes, ["conv_id", "range"]).withColumn(
        "place", F.col("place") + F.col("before")
    )


def _both(function) -> tuple:
    """``function`` applied to two independent hashes of a turn: 128 bits identify a prefix."""
    return function("h1"), function("h2")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) of the conversations that are no prefix or copy of another."""
    placed = _placed(turns).select(
        "conv_id", "range", "place", "role", "text",
        F.xxhash64("place", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))).alias("h1"),
        F.xxhash64(F.lit(7), "text", F.lit("\0"), "role", "place").alias("h2"),
    ).checkpoint()
    wholes = placed.groupBy("conv_id").agg(F.count("*").alias("k"), *[c.alias(n) for c, n in zip(_both(F.bit_xor), ("p1", "p2"), strict=True)])
    wholes = wholes.groupBy("k", "p1", "p2").agg(F.min("conv_id").alias("conv_id"))

    # Only one of several equal conversations needs its prefixes listed.
    rows = placed.join(wholes.select("conv_id", F.col("k").alias("turns")), "conv_id")
    ranges = rows.groupBy("conv_id", "range").agg(*[c.alias(n) for c, n in zip(_both(F.bit_xor), ("r1", "r2"), strict=True)])
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("conv_id", "range", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("r1", "r2")])
    so_far = Window.partitionBy("conv_id", "range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = rows.select("conv_id", "range", "place", "turns", *[c.over(so_far).alias(n) for c, n in zip(_both(F.bit_xor), ("s1", "s2"), strict=True)])
    prefixes = prefixes.join(ranges, ["conv_id", "range"]).filter("place < turns").select(
        F.col("place").alias("k"), F.col("s1").bitwiseXOR(F.col("r1")).alias("p1"), F.col("s2").bitwiseXOR(F.col("r2")).alias("p2")
    ).distinct()
    kept = wholes.join(prefixes, ["k", "p1", "p2"], "left_anti").select("conv_id")
    return placed.join(kept, "conv_id", "left_semi").select("conv_id", "place", "role", "text")


def format_chats(turns: DataFrame) -> DataFrame:
    """Maximal conversations of ``turns`` (conv_id, turn, role, text) as training text.

    Returns conv_id, part, n_turns and text. A turn reads ``<|im_start|>role``, its text and ``<|im_end|>``; marks inside
    a text are broken up so that it cannot end its turn. Conversations of over 512 turns continue in further parts.
    Turns are ordered by number, NULL first, then role and text; exact repeats of a turn count once. A NULL role reads
    ``user``, a NULL text is empty, and turns without conv_id are left out.
    """
    safe = lambda c: F.regexp_replace(c, r"<\|(im_start|im_end)\|>", "<| $1 |>")
    line = F.concat(
        F.lit("<|im_start|>"), safe(F.coalesce("role", F.lit("user"))), F.lit("\n"), safe(F.coalesce("text", F.lit(""))), F.lit("<|im_end|>\n")
    )
    rows = maximal_conversations(turns).select("conv_id", F.floor((F.col("place") - 1) / PART_TURNS).alias("part"), F.struct("place", line.alias("line")).alias("t"))
    return rows.groupBy("conv_id", "part").agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", "part", "n_turns", F.array_join("t.line", "").alias("text")
    )
