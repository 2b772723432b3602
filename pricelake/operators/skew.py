"""Joins and ordered comparisons that stay balanced when one key is hot.

One offer can hold a large share of all observations. Joining such a key
through a shuffle sends all of its rows to one task, and a window partitioned
by it sorts them all in one task. The helpers here split hot keys off: their
few matching rows are broadcast (the hot set is bounded by construction,
since at most ``1 / hot_share`` keys can each hold more than that share), and
their windows run per time bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.01

# Largest lookup, in rows, that is broadcast after its size has been checked.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a
    large table, which then joins through an ordinary shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def hot_threshold(keys: DataFrame, count_column: str, hot_share: float = DEFAULT_HOT_SHARE) -> int:
    """Row count above which a key is hot: ``hot_share`` of all rows, at least 1."""
    total = keys.agg(F.sum(count_column)).first()[0] or 0
    return max(1, int(total * hot_share))


def _prefixed(df: DataFrame, columns, prefix: str) -> DataFrame:
    for name in columns:
        df = df.withColumnRenamed(name, prefix + name)
    return df


def _on(big: DataFrame, small: DataFrame, columns, prefix: str):
    cond = None
    for name in columns:
        term = big[name].eqNullSafe(small[prefix + name])
        cond = term if cond is None else cond & term
    return cond


def split_hot_join(
    big: DataFrame,
    keyed: DataFrame,
    key_columns,
    hot_flag: str,
) -> DataFrame:
    """Inner join of ``big`` to one-row-per-key ``keyed`` on NULL-safe ``key_columns``.

    Rows of ``keyed`` with ``hot_flag`` true are few (bounded by the hot share)
    and are broadcast, so the rows of ``big`` that hit them never shuffle.
    The remaining rows join through an ordinary shuffle join, where no key
    holds more than the hot share.
    """
    prefix = "__k_"
    keyed = _prefixed(keyed, key_columns, prefix)
    hot = keyed.filter(F.col(hot_flag))
    cold = keyed.filter(~F.col(hot_flag))
    hot_keys = hot.select([prefix + c for c in key_columns])

    hot_rows = big.join(F.broadcast(hot), _on(big, hot, key_columns, prefix), "inner")
    cold_big = big.join(F.broadcast(hot_keys), _on(big, hot_keys, key_columns, prefix), "left_anti")
    cold_rows = cold_big.join(cold, _on(cold_big, cold, key_columns, prefix), "inner")
    drop = [prefix + c for c in key_columns]
    return hot_rows.drop(*drop).unionByName(cold_rows.drop(*drop))


def time_bucket(ts_column: str, hot: F.Column, bucket_seconds: int) -> F.Column:
    """Bucket index that increases with time for hot keys; a single bucket otherwise."""
    micros = F.unix_micros(F.col(ts_column))
    return F.when(hot, F.floor(micros / F.lit(bucket_seconds * 1_000_000))).otherwise(F.lit(0)).cast("long")


def ordered_neighbours(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    values: list[str],
    hot_share: float = DEFAULT_HOT_SHARE,
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Adds ``prev`` and ``next`` (structs of ``values``) and 1-based ``ordinal`` per ``key``.

    Rows are ordered by ``(ts, tiebreak)``. Keys holding more than
    ``hot_share`` of all rows are windowed per time bucket: a bucket's first
    and last rows take their neighbours from the adjacent buckets' edge rows,
    and ordinals add the row counts of earlier buckets. The hot key list is
    bounded by ``1 / hot_share`` and is broadcast.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    threshold = hot_threshold(counts, "__n", hot_share)
    hot_keys = counts.filter(F.col("__n") > F.lit(threshold)).select(F.col(key).alias("__hk"))
    tagged = (
        df.join(F.broadcast(hot_keys), df[key] == hot_keys["__hk"], "left")
        .withColumn("__hot", F.col("__hk").isNotNull())
        .drop("__hk")
    )
    tagged = tagged.withColumn("__b", time_bucket(ts, F.col("__hot"), bucket_seconds))
    vals = F.struct(*[F.col(v) for v in values])
    pos = F.struct(F.col(ts), F.col(tiebreak))
    part = Window.partitionBy(key, "__b")
    w = part.orderBy(F.col(ts).asc(), F.col(tiebreak).asc())
    stepped = tagged.select(
        "*",
        F.lag(vals).over(w).alias("__lag"),
        F.lead(vals).over(w).alias("__lead"),
        F.row_number().over(w).alias("__rn"),
        F.count(F.lit(1)).over(part).alias("__cnt"),
    )
    edges = (
        tagged.filter("__hot")
        .groupBy(key, "__b")
        .agg(
            F.max_by(vals, pos).alias("__tail"),
            F.min_by(vals, pos).alias("__head"),
            F.count(F.lit(1)).alias("__bn"),
        )
    )
    across = Window.partitionBy(key).orderBy("__b")
    adj = edges.select(
        F.col(key).alias("__ek"),
        F.col("__b").alias("__eb"),
        F.lag("__tail").over(across).alias("__prev_tail"),
        F.lead("__head").over(across).alias("__next_head"),
        F.sum("__bn").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("__offset"),
    )
    joined = stepped.join(adj, (stepped[key] == adj["__ek"]) & (stepped["__b"] == adj["__eb"]), "left")
    out = joined.select(
        "*",
        F.when(F.col("__rn") == 1, F.col("__prev_tail")).otherwise(F.col("__lag")).alias("prev"),
        F.when(F.col("__rn") == F.col("__cnt"), F.col("__next_head")).otherwise(F.col("__lead")).alias("next"),
        (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__rn")).alias("ordinal"),
    )
    return out.drop(
        "__hot", "__b", "__lag", "__lead", "__rn", "__cnt", "__ek", "__eb", "__prev_tail", "__next_head", "__offset"
    )
