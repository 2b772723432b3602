"""Small helpers shared by the corpus operators: per-text Arrow columns and shared working tables."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pricelake.session import run_folder

#: Rows handled at once inside a task, so that long texts do not pile up in Python.
ROWS_AT_ONCE = 512


def kept_between_tasks(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, made once per Python worker and reused by its later tasks that ask for the same ``key``.

    Only the last such value is kept. It hangs on a module of its own, as this code arrives anew with every task.
    """
    name = "pricelake_kept_between_tasks"
    holder = sys.modules.setdefault(name, types.ModuleType(name))
    if getattr(holder, "key", None) != key:
        holder.key = holder.value = None
        holder.value = make()
        holder.key = key
    return holder.value


def add_text_columns(
    df: DataFrame, column: str, make: Callable[[], Callable[[list], list[list]]], added: str, keep: list[str]
) -> DataFrame:
    """``df[keep]`` plus the columns of DDL ``added``, computed from the strings of ``column``.

    ``make`` runs once per task and returns a function from a list of texts (None for NULL) to one list
    per added column. Kept columns pass through as Arrow arrays, so their NULLs and types stay as they are.
    """
    fields = T._parse_datatype_string(added).fields
    schema = T.StructType([df.schema[name] for name in keep] + fields)
    types = [f.type for f in to_arrow_schema(T.StructType(fields))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                columns = compute(part.column(len(keep)).to_pylist())
                arrays = [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *arrays], names=schema.names)

    return df.select(*keep, df[column].alias("__text")).mapInArrow(run, schema)


def keep_texts(df: DataFrame, column: str, make: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """The rows of ``df`` whose string in ``column`` passes a test; columns stay as they are.

    ``make`` runs once per task and returns the test.
    """
    place = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield part.filter(pa.array([test(t) for t in part.column(place).to_pylist()], pa.bool_()))

    return df.mapInArrow(run, df.schema)


def stored(df: DataFrame, purpose: str, codec: str = "snappy", path: str | None = None) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder (or to ``path`` there) and read back.

    Later steps then depend on files that outlive an executor, not on its memory or local disk.
    """
    spark: SparkSession = df.sparkSession
    path = path or run_folder(spark, purpose)
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, shuffle files go when the query that made them ends, not when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class WorkingTables:
    """Large tables of one computation, each of which only the next step reads, so that one is kept at a time."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose, self.made = spark, purpose, []

    def store(self, df: DataFrame) -> DataFrame:
        """Stores ``df`` and then removes the table stored before it."""
        path = run_folder(self.spark, self.purpose)
        table = stored(df, self.purpose, "zstd", path)
        for old in self.made:
            place = self.spark._jvm.org.apache.hadoop.fs.Path(old)
            place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)
        self.made = [path]
        return table
