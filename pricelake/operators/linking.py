"""Recognising one product under several names: links by barcode and shop SKU, and merging of spelling variants.

Both work on graphs or groups that one value can dominate, such as a placeholder barcode that millions of items carry. Such
a value costs one link per product that has it, never pairs of products.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.catalog import Catalog
from pricelake.functions.keys import stable_id
from pricelake.functions.text import strip_space
from pricelake.operators.clean import accepted_items, clean_items, validate_items
from pricelake.operators.components import components
from pricelake.operators.skew import broadcast_if_small

PRODUCT = ("name", "category", "subcategory")


def link_products(items: DataFrame) -> DataFrame:
    """One row per product of the accepted feed items, with the group of products it is linked to.

    A product is a name with category and subcategory, compared exactly. Products are linked when items of both carry the
    same barcode, or the same SKU in one store; empty values link nothing. ``group_name`` is the name most of the group's
    items carry, ties by the smallest.
    """
    accepted = accepted_items(validate_items(clean_items(items, keep=("ean",))))
    # Repeated observations of an offer collapse here, so everything below works on distinct combinations.
    seen = accepted.groupBy(*PRODUCT, "store", "sku", "ean").agg(F.count(F.lit(1)).alias("items"))
    seen = seen.withColumn("node", stable_id("product", *[F.col(c) for c in PRODUCT])).checkpoint()

    filled = lambda name: F.col(name).isNotNull() & (F.col(name) != "")
    marks = F.array_compact(F.array(
        F.when(filled("ean"), stable_id("ean", F.col("ean"))), F.when(filled("sku"), stable_id("sku", F.col("store"), F.col("sku"))),
    ))
    carried = seen.select("node", F.explode(marks).alias("mark")).distinct()
    least = carried.groupBy("mark").agg(F.min("node").alias("b"))
    groups = components(carried.join(least, "mark").select(F.col("node").alias("a"), "b"))

    products = seen.groupBy("node", *PRODUCT).agg(F.sum("items").alias("items"))
    placed = products.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    names = placed.groupBy("group", "name").agg(F.sum("items").alias("items"), F.count(F.lit(1)).alias("products"))
    about = names.groupBy("group").agg(
        F.min_by("name", F.struct(-F.col("items"), "name")).alias("group_name"), F.sum("products").alias("group_products")
    )
    stores = seen.select("node", "store").distinct().join(groups, "node", "left")
    stores = stores.groupBy(F.coalesce("component", "node").alias("group")).agg(F.count_distinct("store").alias("group_stores"))
    return placed.join(about, "group").join(stores, "group").select(
        *PRODUCT, "items", F.col("group").cast("string").alias("group_id"), "group_name", "group_products", "group_stores"
    )


def spelling_key(name: F.Column) -> F.Column:
    """A name without regard to letter case, composed or decomposed characters, and the amount of white space."""

    # Spark has no function for Unicode's normal forms. A local function travels to executors as code.
    @F.pandas_udf("string")
    def key(names: pd.Series) -> pd.Series:
        plain = lambda text: re.sub(r"\s+", " ", unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).lower())).strip()
        return names.map(plain, na_action="ignore")

    # Most names are ASCII, for which built-in functions give the same key.
    ascii_key = F.regexp_replace(F.lower(strip_space(name)), r"[\s\x{0B}\x{1C}-\x{1F}]+", " ")
    return F.when(name.rlike(r"^[\x{20}-\x{7E}]*$"), ascii_key).otherwise(key(name))


@dataclass(frozen=True)
class MergeResult:
    """A catalogue without split products; ``merged`` lists removed product ids with the product that replaces each."""

    catalog: Catalog
    merged: DataFrame


def merge_split_products(catalog: Catalog) -> MergeResult:
    """Merges products of one category whose names differ only in spelling, with their offers and history.

    The product created first stays, ties by the smallest name. Where offers of one store then share their SKU, the one seen
    last stays and takes over the earliest first-seen time and the history of the others.
    """
    products = catalog.products.select("product_id", "category_id", "name", "created_at", spelling_key(F.col("name")).alias("spelling"))
    same = Window.partitionBy("category_id", "spelling")
    first = F.min(F.struct("created_at", "name", "product_id")).over(same)["product_id"]
    merged = products.filter("spelling is not null").select(F.col("product_id").alias("removed_id"), first.alias("kept_id"))
    merged = merged.filter("removed_id <> kept_id").checkpoint()
    removed = broadcast_if_small(merged)

    offers = catalog.store_products
    columns = offers.columns
    moved = offers.join(removed, offers["product_id"] == F.col("removed_id"), "left")
    moved = moved.withColumn("product_id", F.coalesce("kept_id", "product_id")).select(*columns)
    kept = broadcast_if_small(merged.select(F.col("kept_id").alias("product_id")).distinct())
    touched = moved.join(kept, "product_id", "left_semi").select(*columns)
    one_offer = Window.partitionBy("supermarket_id", "product_id", "external_store_sku")
    latest = F.max(F.struct("last_seen_at", "last_seq", -F.col("store_product_id"))).over(one_offer)["col3"]
    touched = touched.withColumn("first_seen_at", F.min("first_seen_at").over(one_offer)).withColumn("winner_id", -latest).checkpoint()
    stay = touched.filter("store_product_id = winner_id").select(*columns)
    offers = moved.join(kept, "product_id", "left_anti").select(*columns).unionByName(stay)

    replaced = touched.filter("store_product_id <> winner_id").select(F.col("store_product_id").alias("old_id"), "winner_id")
    history = catalog.history
    changed = history.join(broadcast_if_small(replaced), history["store_product_id"] == F.col("old_id"), "left")
    changed = changed.withColumn("store_product_id", F.coalesce("winner_id", "store_product_id")).select(*history.columns)

    left = catalog.products.join(removed, F.col("product_id") == F.col("removed_id"), "left_anti")
    return MergeResult(catalog.with_tables(products=left, store_products=offers, product_availability_history=changed), merged)


def merge_report(before: Catalog, after: Catalog, merged: DataFrame) -> DataFrame:
    """Per product that absorbed others: how many, and its offers and history rows before and after."""
    groups = merged.groupBy(F.col("kept_id").alias("product_id")).agg(F.count(F.lit(1)).alias("absorbed"))
    members = merged.select("kept_id", F.col("removed_id").alias("product_id")).union(merged.select("kept_id", "kept_id").distinct())
    had = before.store_products.select("product_id").join(members, "product_id")
    had = had.groupBy(F.col("kept_id").alias("product_id")).agg(F.count(F.lit(1)).alias("offers_before"))
    offers = after.store_products.select("store_product_id", "product_id").join(groups.select("product_id"), "product_id")
    rows = after.history.groupBy("store_product_id").agg(F.count(F.lit(1)).alias("rows"))
    has = offers.join(rows, "store_product_id", "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("offers_after"), F.sum("rows").alias("history_rows")
    )
    own = after.categories.select("category_id", F.col("name").alias("category"), F.col("parent_category_id").alias("parent_id"))
    parent = after.categories.select(F.col("category_id").alias("parent_id"), F.col("name").alias("parent_category"))
    out = after.products.select("product_id", "name", "category_id").join(groups, "product_id").join(own, "category_id", "left")
    out = out.join(parent, "parent_id", "left").join(had, "product_id", "left").join(has, "product_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return out.select("name", "category", "parent_category", "absorbed", *map(count, ("offers_before", "offers_after", "history_rows")))
