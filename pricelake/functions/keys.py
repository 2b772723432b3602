"""Stable 64-bit ids from natural keys.

A new row's id is the xxhash64 of its natural key encoded as a JSON array, so
``('a', NULL)`` and ``(NULL, 'a')`` differ and the same key always gets the
same id, whatever the partitioning or retry.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stable_id(namespace: str, *cols: Column) -> Column:
    parts = [F.lit(namespace)] + [c.cast("string") for c in cols]
    return F.xxhash64(F.to_json(F.array(*parts)))


def null_safe_on(left, right, columns) -> Column:
    """Join condition equating ``columns`` of two frames, NULL equal to NULL."""
    cond = None
    for name in columns:
        term = left[name].eqNullSafe(right[name])
        cond = term if cond is None else cond & term
    return cond


def numbered(df: DataFrame, column: str, order: list[str], first: int = 0) -> DataFrame:
    """``df`` with ``column`` counting its rows in ``order``, from ``first`` on.

    Rows are sorted by range over all tasks. Each then needs only the number of rows in the ranges before its own.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.withColumn("__place", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("__place", 33)
    sizes = sorted(placed.groupBy(task.alias("task")).count().collect())  # one row per task
    before = accumulate((n for _, n in sizes), initial=first)
    starts = F.create_map(*[F.lit(x).cast("bigint") for (t, _), n in zip(sizes, before) for x in (t, n)]) if sizes else F.lit(None)
    place = F.col("__place") - F.shiftleft(task, 33)
    return placed.withColumn(column, place + (starts[task] if sizes else F.lit(first))).drop("__place")
