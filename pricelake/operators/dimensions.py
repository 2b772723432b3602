"""Insert-if-absent loading of the catalogue dimensions.

Each loader takes the existing table and accepted items and returns the rows
to add; an existing row never changes. Work happens on distinct values, so
the item feed is reduced with partial aggregation before any shuffle and the
joins run on small, deduplicated frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.keys import null_safe_on, stable_id


def normalised_category(items: DataFrame) -> DataFrame:
    """Adds ``cat_n``: the item's category when it has a subcategory, else NULL.

    An item without a subcategory names no category at all, so its category
    text does not take part in the product or offer key.
    """
    return items.withColumn("cat_n", F.when(F.col("subcategory").isNotNull(), F.col("category")))


def new_supermarkets(supermarkets: DataFrame, accepted: DataFrame) -> DataFrame:
    """Store names absent from ``supermarkets``, dated by their earliest observation."""
    firsts = accepted.groupBy("store").agg(F.min("observed_at").alias("first_observed"))
    absent = firsts.join(supermarkets, firsts["store"] == supermarkets["name"], "left_anti")
    return absent.select(
        stable_id("supermarket", F.col("store")).alias("supermarket_id"),
        F.col("store").alias("name"),
        F.col("first_observed").alias("created_at"),
        F.col("first_observed").alias("updated_at"),
    )


def supermarket_ids(supermarkets: DataFrame, added: DataFrame) -> DataFrame:
    """Store name to id, the smallest id where a name is held twice."""
    return (
        supermarkets.select("supermarket_id", "name")
        .unionByName(added.select("supermarket_id", "name"))
        .groupBy("name")
        .agg(F.min("supermarket_id").alias("supermarket_id"))
    )


def category_pairs(accepted: DataFrame) -> DataFrame:
    """Distinct (root name, child name) named by items; child is NULL for a lone root."""
    with_sub = normalised_category(accepted).filter(F.col("subcategory").isNotNull())
    pairs = with_sub.select("cat_n", "subcategory").distinct()
    return pairs.select(
        F.coalesce("cat_n", "subcategory").alias("root"),
        F.when(F.col("cat_n").isNotNull(), F.col("subcategory")).alias("child"),
        "cat_n",
        "subcategory",
    )


def resolve_categories(categories: DataFrame, accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Category ids for item category pairs, and the categories to add.

    Returns ``(item_categories, added)``: ``item_categories`` maps
    (cat_n, subcategory) to ``category_id``; ``added`` holds new rows with
    ``category_id, name, parent_category_id, parent_name``.
    """
    pairs = category_pairs(accepted)
    existing_roots = (
        categories.filter(F.col("parent_category_id").isNull())
        .groupBy("name")
        .agg(F.min("category_id").alias("existing_id"))
    )
    roots = pairs.select("root").distinct()
    roots = roots.join(existing_roots, roots["root"] == existing_roots["name"], "left").select(
        "root",
        F.coalesce("existing_id", stable_id("category", F.col("root"), F.lit(None))).alias("root_id"),
        F.col("existing_id").isNull().alias("root_is_new"),
    )
    existing_children = (
        categories.filter(F.col("parent_category_id").isNotNull())
        .groupBy("name", "parent_category_id")
        .agg(F.min("category_id").alias("existing_id"))
    )
    children = pairs.filter(F.col("child").isNotNull()).join(roots, "root")
    children = children.join(
        existing_children,
        (children["child"] == existing_children["name"])
        & (children["root_id"] == existing_children["parent_category_id"]),
        "left",
    ).select(
        "cat_n", "subcategory", "root", "root_id", "child",
        F.coalesce("existing_id", stable_id("category", F.col("child"), F.col("root_id"))).alias("child_id"),
        F.col("existing_id").isNull().alias("child_is_new"),
    )
    lone_roots = pairs.filter(F.col("child").isNull()).join(roots, "root")
    item_categories = children.select(
        "cat_n", "subcategory", F.col("child_id").alias("category_id"),
        F.col("child").alias("category_name"), F.col("root").alias("parent_name"),
    ).unionByName(
        lone_roots.select(
            "cat_n", "subcategory", F.col("root_id").alias("category_id"),
            F.col("root").alias("category_name"), F.lit(None).cast("string").alias("parent_name"),
        )
    )
    added = (
        roots.filter("root_is_new")
        .select(
            F.col("root_id").alias("category_id"), F.col("root").alias("name"),
            F.lit(None).cast("long").alias("parent_category_id"),
            F.lit(None).cast("string").alias("parent_name"),
        )
        .unionByName(
            children.filter("child_is_new")
            .select(
                F.col("child_id").alias("category_id"), F.col("child").alias("name"),
                F.col("root_id").alias("parent_category_id"), F.col("root").alias("parent_name"),
            )
            .distinct()
        )
    )
    return item_categories, added


def described_items(accepted: DataFrame) -> DataFrame:
    """Distinct quantity types, units, statuses and currencies that items have together, with the lowest-``seq`` unit name."""
    return accepted.groupBy("quantity_type", "unit_abbrev", "availability", "currency_code").agg(
        F.min_by("unit_name", "seq").alias("unit_name"), F.min("seq").alias("seq")
    )


def new_lookup_values(existing: DataFrame, accepted: DataFrame, item_column: str, name_column: str) -> DataFrame:
    """Distinct non-NULL values of ``item_column`` absent from ``existing[name_column]``."""
    values = accepted.select(F.col(item_column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return values.join(existing, values["value"] == existing[name_column], "left_anti")


def new_quantity_types(quantity_types: DataFrame, accepted: DataFrame) -> DataFrame:
    values = new_lookup_values(quantity_types, accepted, "quantity_type", "name")
    return values.select(stable_id("quantity_type", F.col("value")).alias("quantity_type_id"), F.col("value").alias("name"))


def new_availability_statuses(statuses: DataFrame, accepted: DataFrame) -> DataFrame:
    values = new_lookup_values(statuses, accepted, "availability", "name")
    return values.select(
        stable_id("availability_status", F.col("value")).alias("availability_status_id"),
        F.col("value").alias("name"),
        F.lit(None).cast("string").alias("description"),
    )


def new_currencies(currencies: DataFrame, accepted: DataFrame) -> DataFrame:
    values = new_lookup_values(currencies, accepted, "currency_code", "currency_code")
    return values.select(F.col("value").alias("currency_code"), F.col("value").alias("name"))


def new_units(units: DataFrame, accepted: DataFrame) -> DataFrame:
    """One unit per new abbreviation, named after the lowest-``seq`` item using it."""
    firsts = (
        accepted.filter(F.col("unit_abbrev").isNotNull())
        .groupBy("unit_abbrev")
        .agg(F.min_by("unit_name", "seq").alias("unit_name"))
    )
    absent = firsts.join(units, firsts["unit_abbrev"] == units["abbreviation"], "left_anti")
    return absent.select(
        stable_id("unit", F.col("unit_abbrev")).alias("unit_id"),
        F.col("unit_name").alias("name"),
        F.col("unit_abbrev").alias("abbreviation"),
    )


def lookup_ids(table: DataFrame, id_column: str, name_column: str, alias: str) -> DataFrame:
    """Name to the smallest id holding it."""
    return table.groupBy(F.col(name_column).alias(alias)).agg(F.min(id_column).alias(id_column))


def resolve_products(products: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Product ids for (name, category_id) of ``keys``, and the products to add.

    ``keys`` needs ``name``, ``category_id`` and ``first_observed``. Returns
    ``(product_keys, added)`` where ``product_keys`` has ``name, category_id,
    product_id, is_new_product``.
    """
    wanted = keys.groupBy("name", "category_id").agg(F.min("first_observed").alias("created_at"))
    existing = products.groupBy("name", "category_id").agg(F.min("product_id").alias("existing_id"))
    joined = wanted.join(existing, null_safe_on(wanted, existing, ["name", "category_id"]), "left").select(
        wanted["name"], wanted["category_id"], wanted["created_at"],
        F.coalesce(existing["existing_id"], stable_id("product", wanted["name"], wanted["category_id"])).alias("product_id"),
        existing["existing_id"].isNull().alias("is_new_product"),
    )
    added = joined.filter("is_new_product").select(
        "product_id", "name", "category_id",
        F.lit(None).cast("string").alias("description"), F.lit(None).cast("string").alias("sku"),
        "created_at", F.col("created_at").alias("updated_at"),
    )
    return joined.drop("created_at"), added
