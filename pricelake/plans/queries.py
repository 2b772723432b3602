"""Catalogue queries: search, comparison, browsing, details, history and ad-hoc SQL.

Each takes a ``Catalog`` first and returns a lazy DataFrame. *Base* is offers
inner-joined to their product and store; optional filters are applied before
the joins so Catalyst pushes them to the scans. Text order is binary and ties
are broken on the remaining output columns, NULLs last, so results are
deterministic, also under a limit (planned as a top-k, not a full sort).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.catalog import Catalog
from pricelake.functions.text import name_matches, store_filter


def _stores(catalog: Catalog, store_name: str | None) -> DataFrame:
    sm = catalog.supermarkets.select(F.col("supermarket_id").alias("sm_id"), F.col("name").alias("store_name"))
    wanted = store_filter(store_name)
    return sm if wanted is None else sm.filter(F.col("store_name") == F.lit(wanted))


def _products(catalog: Catalog, keyword: str | None) -> DataFrame:
    p = catalog.products.select(
        F.col("product_id").alias("p_id"), F.col("name").alias("product_name"), F.col("category_id").alias("p_cat")
    )
    return p if keyword is None else p.filter(name_matches(F.col("product_name"), keyword))


def base(catalog: Catalog, keyword: str | None = None, store_name: str | None = None) -> DataFrame:
    """Offers joined to (matching) products and (the chosen) stores."""
    offers = catalog.store_products
    products = _products(catalog, keyword)
    stores = _stores(catalog, store_name)
    return offers.join(products, offers["product_id"] == products["p_id"], "inner").join(
        stores, offers["supermarket_id"] == stores["sm_id"], "inner"
    )


def _with_categories(df: DataFrame, catalog: Catalog, how: str = "left") -> DataFrame:
    cats = catalog.categories.select(
        F.col("category_id").alias("c_id"), F.col("name").alias("category"), F.col("parent_category_id").alias("c_parent")
    )
    parents = catalog.categories.select(F.col("category_id").alias("pc_id"), F.col("name").alias("parent_category"))
    return df.join(cats, F.col("p_cat") == cats["c_id"], how).join(parents, F.col("c_parent") == parents["pc_id"], "left")


def _with_unit(df: DataFrame, catalog: Catalog) -> DataFrame:
    units = catalog.units.select(
        F.col("unit_id").alias("u_id"), F.col("name").alias("unit_name"), F.col("abbreviation").alias("unit_abbrev")
    )
    return df.join(units, df["unit_id"] == units["u_id"], "left")


def _sort_key(name: str, direction: str) -> Column:
    col = F.col(name)
    return {"asc": col.asc_nulls_last(), "desc": col.desc_nulls_last()}[direction]


def ordered(df: DataFrame, first: list[tuple[str, str]], columns: list[str]) -> DataFrame:
    """Sort by ``first`` (name, "asc" or "desc"), then every other column ascending; NULLs last."""
    named = {name for name, _ in first}
    keys = [_sort_key(n, d) for n, d in first] + [_sort_key(c, "asc") for c in columns if c not in named]
    return df.orderBy(*keys)


def _sorted_limit(df: DataFrame, first: list[tuple[str, str]], columns: list[str], limit: int | None) -> DataFrame:
    out = ordered(df.select(*columns), first, columns)
    return out if limit is None else out.limit(limit)


SEARCH_COLUMNS = ["product_name", "store_name", "price", "currency_code", "url", "category", "parent_category"]
COMPARE_COLUMNS = ["product_name", "store_name", "price", "currency_code", "unit_price", "unit_abbrev", "url"]
BROWSE_COLUMNS = ["product_name", "store_name", "price", "currency_code", "url"]
DETAIL_COLUMNS = [
    "product_name", "store_name", "price", "currency_code", "unit_price", "unit_quantity", "unit_name",
    "unit_abbrev", "quantity_type", "availability", "nutrition_raw", "url", "category", "parent_category",
    "first_seen_at", "last_seen_at",
]
HISTORY_COLUMNS = [
    "product_name", "store_name", "price", "unit_price", "availability", "recorded_at", "current_price",
    "current_unit_price",
]


def search_products(catalog: Catalog, keyword: str, store_name: str | None = None, limit: int = 20) -> DataFrame:
    """Offers whose product name contains ``keyword``, cheapest first, with categories."""
    df = _with_categories(base(catalog, keyword, store_name), catalog)
    return _sorted_limit(df, [("price", "asc")], SEARCH_COLUMNS, limit)


def compare_prices(catalog: Catalog, keyword: str) -> DataFrame:
    """Every store's offer of matching products, by product name then price."""
    df = _with_unit(base(catalog, keyword), catalog)
    return _sorted_limit(
        df, [("product_name", "asc"), ("price", "asc")], COMPARE_COLUMNS, None
    )


def get_categories(catalog: Catalog) -> DataFrame:
    """Distinct products per (category, parent category), most first."""
    p = catalog.products.select(F.col("product_id"), F.col("category_id").alias("p_cat"))
    df = _with_categories(p, catalog, how="inner")
    out = df.groupBy("category", "parent_category").agg(F.count_distinct("product_id").alias("product_count"))
    return out.orderBy(
        F.col("product_count").desc(), F.col("category").asc_nulls_last(), F.col("parent_category").asc_nulls_last()
    )


def get_categories_by_store(catalog: Catalog, store_name: str) -> DataFrame:
    """One store's offers per (category, parent category), most first."""
    wanted = (store_name or "").lower()
    df = _with_categories(base(catalog, None, None).filter(F.col("store_name") == F.lit(wanted)), catalog, how="inner")
    out = df.groupBy("category", "parent_category").agg(F.count(F.lit(1)).alias("product_count"))
    return out.orderBy(
        F.col("product_count").desc(), F.col("category").asc_nulls_last(), F.col("parent_category").asc_nulls_last()
    )


def get_products_in_category(
    catalog: Catalog, category_name: str, store_name: str | None = None, limit: int = 50
) -> DataFrame:
    """Offers whose product's own category name contains ``category_name``."""
    cats = catalog.categories.select(F.col("category_id").alias("c_id"), F.col("name").alias("category")).filter(
        name_matches(F.col("category"), category_name)
    )
    df = base(catalog, None, store_name)
    df = df.join(cats, df["p_cat"] == cats["c_id"], "inner")
    return _sorted_limit(
        df, [("product_name", "asc"), ("price", "asc")], BROWSE_COLUMNS, limit
    )


def get_product_details(catalog: Catalog, product_name: str, store_name: str | None = None) -> DataFrame:
    """Every attribute of matching offers, with lookups and categories resolved to names."""
    qts = catalog.quantity_types.select(F.col("quantity_type_id").alias("qt_id"), F.col("name").alias("quantity_type"))
    sts = catalog.availability_statuses.select(
        F.col("availability_status_id").alias("as_id"), F.col("name").alias("availability")
    )
    df = _with_unit(base(catalog, product_name, store_name), catalog)
    df = df.join(qts, df["quantity_type_id"] == qts["qt_id"], "left").join(
        sts, df["availability_status_id"] == sts["as_id"], "left"
    )
    df = _with_categories(df, catalog)
    return _sorted_limit(
        df, [("store_name", "asc"), ("product_name", "asc")], DETAIL_COLUMNS, None
    )


def get_nutrition(catalog: Catalog, product_name: str, store_name: str | None = None) -> DataFrame:
    """Stored nutrition documents of matching offers; ``{}`` counts as present."""
    df = base(catalog, product_name, store_name).filter(F.col("nutrition_raw").isNotNull())
    columns = ["product_name", "store_name", "nutrition_raw"]
    return _sorted_limit(df, [("store_name", "asc"), ("product_name", "asc")], columns, None)


def list_supermarkets(catalog: Catalog) -> DataFrame:
    """Per supermarket: offers, earliest first-seen, latest last-seen; empty stores give 0."""
    per_store = catalog.store_products.groupBy("supermarket_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("first_seen_at").alias("earliest_data"),
        F.max("last_seen_at").alias("latest_data"),
    )
    sm = catalog.supermarkets
    df = sm.join(per_store, "supermarket_id", "left")
    return df.select(
        F.col("name").alias("store_name"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("product_count"),
        "earliest_data", "latest_data",
    ).orderBy(F.col("store_name").asc_nulls_last(), F.col("product_count"), F.col("earliest_data"))


def get_cheapest(catalog: Catalog, keyword: str, limit: int = 10) -> DataFrame:
    """The globally cheapest matching offers by shelf price, whatever the currency or pack size."""
    df = _with_unit(base(catalog, keyword).filter(F.col("price").isNotNull()), catalog)
    return _sorted_limit(df, [("price", "asc")], COMPARE_COLUMNS, limit)


def get_price_history(
    catalog: Catalog,
    product_name: str,
    store_name: str | None = None,
    days: int = 30,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Recorded earlier values of matching offers from ``as_of - days`` on, beside current prices.

    The bound is inclusive with no upper limit. The history table is
    partitioned by ``recorded_date``, so the date form of the bound is applied
    too and prunes partitions.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    start = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days))
    hist = catalog.product_availability_history.filter(
        (F.col("recorded_date") >= F.to_date(start)) & (F.col("recorded_at") >= start)
    )
    sts = catalog.availability_statuses.select(
        F.col("availability_status_id").alias("as_id"), F.col("name").alias("availability")
    )
    offers = base(catalog, product_name, store_name).select(
        F.col("store_product_id").alias("o_id"), "product_name", "store_name",
        F.col("price").alias("current_price"), F.col("unit_price").alias("current_unit_price"),
    )
    df = hist.join(offers, hist["store_product_id"] == offers["o_id"], "inner").join(
        sts, hist["availability_status_id"] == sts["as_id"], "left"
    )
    return _sorted_limit(df, [("recorded_at", "desc")], HISTORY_COLUMNS, None)


def execute_query(catalog: Catalog, sql: str, params=None) -> DataFrame:
    """Run caller SQL over the nine tables with ``:name`` (dict) or ``?`` (list) parameters."""
    if isinstance(params, (str, bytes, bytearray)):
        raise TypeError("params must be a mapping or a sequence, not text")
    catalog.register_views()
    spark = catalog.supermarkets.sparkSession
    if params is None:
        return spark.sql(sql)
    if isinstance(params, dict):
        return spark.sql(sql, args=dict(params))
    return spark.sql(sql, args=list(params))
