"""Catalogue maintenance: constraint audit, cascading purges and the category walk.

Parquet enforces no keys or references, so the DDL's rules become a
data-quality report, and deletes become new table versions computed with
anti, semi and left joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.catalog import Catalog

PRIMARY_KEYS = {
    "supermarkets": "supermarket_id",
    "categories": "category_id",
    "products": "product_id",
    "quantity_types": "quantity_type_id",
    "units": "unit_id",
    "availability_statuses": "availability_status_id",
    "currencies": "currency_code",
    "store_products": "store_product_id",
    "product_availability_history": "history_id",
}
NATURAL_KEYS = {
    "supermarkets": {"natural_key": ["name"]},
    "categories": {"natural_key": ["name", "parent_category_id"]},
    "products": {"natural_key": ["name", "category_id"]},
    "units": {"natural_key": ["abbreviation"], "unit_name": ["name"]},
    "quantity_types": {"natural_key": ["name"]},
    "availability_statuses": {"natural_key": ["name"]},
    "store_products": {"natural_key": ["supermarket_id", "product_id", "external_store_sku"]},
}
NOT_NULL = {
    "supermarkets": ["name", "created_at", "updated_at"],
    "categories": ["name"],
    "products": ["name", "created_at", "updated_at"],
    "quantity_types": ["name"],
    "units": ["name", "abbreviation"],
    "availability_statuses": ["name"],
    "currencies": ["name"],
    "store_products": ["supermarket_id", "product_id"],
    "product_availability_history": ["store_product_id", "recorded_at"],
}
FOREIGN_KEYS = {
    "categories": [("parent_category_id", "categories")],
    "products": [("category_id", "categories")],
    "store_products": [
        ("supermarket_id", "supermarkets"),
        ("product_id", "products"),
        ("currency_code", "currencies"),
        ("unit_id", "units"),
        ("quantity_type_id", "quantity_types"),
        ("availability_status_id", "availability_statuses"),
    ],
    "product_availability_history": [
        ("store_product_id", "store_products"),
        ("availability_status_id", "availability_statuses"),
    ],
}
CHECKS = {"store_products": [("price", "< 0"), ("unit_price", "< 0"), ("unit_quantity", "<= 0")]}


def _row_rules(catalog: Catalog, table: str) -> DataFrame:
    """Violations of all rules that each row of ``table`` breaks or keeps by itself, counted in one pass.

    References are looked up by left joins with distinct keys, which leave the number of rows as it is.
    """
    df = catalog.table(table)
    rules = {"not_null": reduce(or_, [F.col(c).isNull() for c in NOT_NULL[table]])}
    for col, op in CHECKS.get(table, []):
        rules[f"check_{col}"] = F.expr(f"{col} {op}")
    for col, target in FOREIGN_KEYS.get(table, []):
        found = f"__{col}_found"
        keys = catalog.table(target).select(F.col(PRIMARY_KEYS[target]).alias(found)).distinct()
        df = df.join(keys, F.col(col) == F.col(found), "left")
        rules[f"fk_{col}"] = F.col(col).isNotNull() & F.col(found).isNull()
    counts = df.agg(*[F.count_if(broken).alias(rule) for rule, broken in rules.items()])
    return counts.unpivot([], list(rules), "rule", "violations").select(F.lit(table).alias("table_name"), "rule", "violations")


def _shared_key_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose key (NULLs equal) is held by more than one row; grouping treats NULLs as equal."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return groups.select(F.col("n"))


def audit_catalog(catalog: Catalog) -> DataFrame:
    """One row per (table, rule) with violations above zero; counts rows, not groups."""
    parts = []
    for table, pk in PRIMARY_KEYS.items():
        df = catalog.table(table)
        dup = df.groupBy(pk).agg(F.count(F.lit(1)).alias("n"))
        bad = dup.filter(F.col(pk).isNull() | (F.col("n") > 1))
        parts.append(bad.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit("pk").alias("rule"), "violations"
        ))
    for table, rules in NATURAL_KEYS.items():
        df = catalog.table(table)
        for rule, cols in rules.items():
            shared = _shared_key_rows(df, cols)
            parts.append(shared.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
            ))
    parts += [_row_rules(catalog, table) for table in NOT_NULL]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violations") > 0).select("table_name", "rule", F.col("violations").cast("long"))


@dataclass(frozen=True)
class PurgeResult:
    catalog: Catalog
    report: DataFrame


def purge_store(catalog: Catalog, store_name: str) -> PurgeResult:
    """Remove a supermarket, its offers and their history (the cascade rules)."""
    sm = catalog.supermarkets
    gone_sm = sm.filter(F.col("name") == F.lit(store_name)).select(F.col("supermarket_id").alias("g_sm"))
    offers = catalog.store_products
    gone_offers = offers.join(gone_sm, offers["supermarket_id"] == gone_sm["g_sm"], "left_semi").select(
        F.col("store_product_id").alias("g_sp")
    )
    hist = catalog.product_availability_history
    new = catalog.with_tables(
        supermarkets=sm.join(gone_sm, sm["supermarket_id"] == gone_sm["g_sm"], "left_anti"),
        store_products=offers.join(gone_sm, offers["supermarket_id"] == gone_sm["g_sm"], "left_anti"),
        product_availability_history=hist.join(
            gone_offers, hist["store_product_id"] == gone_offers["g_sp"], "left_anti"
        ),
    )
    return PurgeResult(new, _before_after(catalog, new, ["supermarkets", "store_products", "product_availability_history"]))


def _before_after(old: Catalog, new: Catalog, tables: list[str]) -> DataFrame:
    parts = [
        old.table(t).agg(F.count(F.lit(1)).alias("rows_before")).withColumn("table_name", F.lit(t)).join(
            new.table(t).agg(F.count(F.lit(1)).alias("rows_after")).withColumn("table_name", F.lit(t)), "table_name"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# For each purgeable table: its key column, and the (table, column) pairs set to NULL on removal.
SET_NULL_REFERENCES = {
    "currencies": ("currency_code", [("store_products", "currency_code")]),
    "units": ("unit_id", [("store_products", "unit_id")]),
    "quantity_types": ("quantity_type_id", [("store_products", "quantity_type_id")]),
    "availability_statuses": (
        "availability_status_id",
        [("store_products", "availability_status_id"), ("product_availability_history", "availability_status_id")],
    ),
    "categories": ("category_id", [("products", "category_id")]),
    "products": ("product_id", []),
}


def purge_entities(catalog: Catalog, table: str, keys: list) -> PurgeResult:
    """Remove rows of ``table`` by key under the set-NULL and restrict rules.

    A category with child categories, or a product with offers, is refused;
    then the whole request removes nothing. The report has one row per
    requested key: its outcome (removed, refused or absent) and how many
    referencing rows were set to NULL because of it.
    """
    if table not in SET_NULL_REFERENCES:
        raise ValueError(f"{table!r} cannot be purged by key")
    key_col, refs = SET_NULL_REFERENCES[table]
    spark = catalog.supermarkets.sparkSession
    key_type = catalog.table(table).schema[key_col].dataType.simpleString()
    requested = spark.createDataFrame([(str(k),) for k in keys], "key_value string").distinct()
    requested = requested.withColumn("__k", F.col("key_value").cast(key_type))
    target = catalog.table(table)
    present = requested.join(target.select(F.col(key_col).alias("__t")), F.col("__k") == F.col("__t"), "left_semi")
    if table == "categories":
        blockers = catalog.categories.select(F.col("parent_category_id").alias("__b"))
    elif table == "products":
        blockers = catalog.store_products.select(F.col("product_id").alias("__b"))
    else:
        blockers = None
    if blockers is not None:
        refused = present.join(blockers, F.col("__k") == F.col("__b"), "left_semi")
    else:
        refused = present.limit(0)
    any_refused = not refused.isEmpty()
    removed = present.limit(0) if any_refused else present
    new_tables = {}
    nulled_counts = []
    if not any_refused:
        gone = removed.select(F.col("__k").alias("__g"))
        new_tables[table] = target.join(gone, target[key_col] == gone["__g"], "left_anti")
        for ref_table, ref_col in refs:
            df = new_tables.get(ref_table, catalog.table(ref_table))
            marked = df.join(gone, df[ref_col] == gone["__g"], "left")
            hit = F.col("__g").isNotNull()
            nulled_counts.append(
                marked.filter(hit).groupBy(F.col("__g").cast("string").alias("key_value")).agg(
                    F.count(F.lit(1)).alias("n")
                )
            )
            cols = [F.when(hit, F.lit(None)).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
                    if c == ref_col else F.col(c) for c in df.columns]
            new_tables[ref_table] = marked.select(*cols)
    report = requested.join(present.select("key_value", F.lit(True).alias("__present")), "key_value", "left")
    report = report.join(refused.select("key_value", F.lit(True).alias("__refused")), "key_value", "left")
    if nulled_counts:
        n = nulled_counts[0]
        for extra in nulled_counts[1:]:
            n = n.unionByName(extra)
        n = n.groupBy("key_value").agg(F.sum("n").alias("rows_nulled"))
        report = report.join(n, "key_value", "left")
    else:
        report = report.withColumn("rows_nulled", F.lit(None).cast("long"))
    outcome = (
        F.when(F.col("__present").isNull(), F.lit("absent"))
        .when(F.col("__refused").isNotNull(), F.lit("refused"))
        .when(F.lit(any_refused), F.lit("refused"))
        .otherwise(F.lit("removed"))
    )
    report = report.select(
        "key_value", outcome.alias("outcome"), F.coalesce(F.col("rows_nulled"), F.lit(0)).cast("long").alias("rows_nulled")
    )
    return PurgeResult(catalog.with_tables(**new_tables), report)


def category_ancestry(catalog: Catalog) -> DataFrame:
    """Each category's chain of ancestors to a root, ending at a root, a dangling parent or a cycle.

    Each round takes every unfinished chain one parent further, until none can go on, so depth has no limit. A chain
    never takes in a category twice, so cycles end it. There is one row per category throughout.
    """
    cats = catalog.categories.select("category_id", "name", "parent_category_id").dropDuplicates(["category_id"]).checkpoint()
    walk = cats.select(
        "category_id", F.col("category_id").alias("node_id"), F.col("parent_category_id").alias("parent_id"),
        F.lit(0).alias("depth"), F.col("name").alias("path"), F.array("category_id").alias("visited"),
    )
    up = cats.select(F.col("category_id").alias("up_id"), F.col("name").alias("up_name"), F.col("parent_category_id").alias("up_parent"))
    finished = None
    while not walk.isEmpty():
        further = (F.col("parent_id") == F.col("up_id")) & ~F.array_contains("visited", F.col("up_id"))
        step = walk.join(up, further, "left").checkpoint()
        ended = step.filter("up_id is null").select(*walk.columns)
        finished = ended if finished is None else finished.unionByName(ended)
        walk = step.filter("up_id is not null").select(
            "category_id", F.col("up_id").alias("node_id"), F.col("up_parent").alias("parent_id"),
            (F.col("depth") + 1).alias("depth"), F.concat("up_name", F.lit(" > "), "path").alias("path"),
            F.array_append("visited", F.col("up_id")).alias("visited"),
        )
    walk = walk if finished is None else finished
    last = walk.groupBy("category_id").agg(
        F.max_by(F.struct("node_id", "parent_id", "depth", "path", "visited"), "depth").alias("w")
    )
    ids = cats.select(F.col("category_id").alias("__id"))
    df = last.join(ids, F.col("w.parent_id") == ids["__id"], "left")
    end = (
        F.when(F.col("w.parent_id").isNull(), F.lit("root"))
        .when(F.array_contains(F.col("w.visited"), F.col("w.parent_id")), F.lit("cycle"))
        .when(F.col("__id").isNull(), F.lit("dangling"))
        .otherwise(F.lit("cycle"))
    )
    return df.select(
        "category_id", F.col("w.node_id").alias("root_id"), F.col("w.depth").cast("int").alias("depth"),
        F.col("w.path").alias("path"), end.alias("end_reason"),
    )


def nutrition_facts(catalog: Catalog) -> DataFrame:
    """One row per offer and nutrient from stored nutrition documents of all three shapes."""
    o = catalog.store_products.select("store_product_id", "nutrition_raw").filter(
        F.regexp_extract(F.col("nutrition_raw"), r"^\s*(\S)", 1) == "{"
    )
    shaped = o.select(
        "store_product_id",
        F.from_json(
            "nutrition_raw",
            "values array<struct<description string, unit string, amount string>>, "
            "rows array<struct<type_code string, unit_code string, value string>>",
        ).alias("d"),
        F.from_json("nutrition_raw", "map<string,string>").alias("m"),
    )
    values = shaped.filter(F.col("d.values").isNotNull()).select(
        "store_product_id", F.posexplode("d.values").alias("position", "e")
    ).select(
        "store_product_id", "position", F.col("e.description").alias("nutrient"),
        F.col("e.amount").alias("amount"), F.col("e.unit").alias("unit"),
    )
    rows = shaped.filter(F.col("d.values").isNull() & F.col("d.rows").isNotNull()).select(
        "store_product_id", F.posexplode("d.rows").alias("position", "e")
    ).select(
        "store_product_id", "position", F.col("e.type_code").alias("nutrient"),
        F.col("e.value").alias("amount"), F.col("e.unit_code").alias("unit"),
    )
    flat = shaped.filter(F.col("d.values").isNull() & F.col("d.rows").isNull()).select(
        "store_product_id", F.posexplode("m").alias("position", "nutrient", "amount")
    ).select("store_product_id", "position", "nutrient", "amount", F.lit(None).cast("string").alias("unit"))
    out = values.unionByName(rows).unionByName(flat)
    return out.select("store_product_id", F.col("position").cast("int"), "nutrient", "amount", "unit")
