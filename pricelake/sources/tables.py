"""Typed reads of the Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import schemas
from pricelake.catalog import TABLES, Catalog

_SCHEMAS = {
    **schemas.CATALOG_SCHEMAS,
    "feed_items": schemas.FEED_ITEMS,
    "captures": schemas.CAPTURES,
    "category_codes": schemas.CATEGORY_CODES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    The declared schema is applied at the scan, so only the columns a query uses
    are read and filters are pushed into the Parquet reader.
    """
    return read_path(spark, table_path(folder, name), name, schema)


def read_path(spark: SparkSession, path: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored at ``path`` with its declared schema."""
    schema = schema or _SCHEMAS[name]
    df = spark.read.schema(schema).parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], _SCHEMAS[name])


def load_catalog(spark: SparkSession, folder: str) -> Catalog:
    """The nine catalogue tables of ``folder``; its history is the single stored part there."""
    history = "product_availability_history"
    return Catalog(
        **{name: read_table(spark, folder, name) for name in TABLES},
        history_parts=(table_path(folder, history),),
    )


def feed_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_items")


def captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "captures")


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_codes")
