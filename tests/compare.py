"""Comparing Spark answers with DuckDB answers of the reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = (
    "supermarkets", "categories", "products", "quantity_types", "units", "availability_statuses", "currencies",
    "store_products", "product_availability_history", "feed_items", "captures", "category_codes",
)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def norm_rows(rows):
    return [tuple(norm(v) for v in row) for row in rows]


def key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)
