"""Answers for shoppers: what a shopping list costs in every store, and how much nutrition a krona buys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.catalog import Catalog
from pricelake.functions.text import coop_slug, name_matches
from pricelake.operators.maintenance import nutrition_facts
from pricelake.plans.analytics import priced_offers

#: Grams or millilitres in a unit that unit prices are given for.
UNIT_SIZES = {"kilogram": 1000, "liter": 1000, "centiliter": 10, "gram": 1, "milliliter": 1}


def shopping_list_costs(catalog: Catalog, wanted: Mapping[str, int]) -> DataFrame:
    """The cheapest match in every store for each keyword in ``wanted``, and the cost of the whole list.

    Offers match as in a product search, with a price above zero. All keywords are matched in one pass over the offers. A
    store's total is NULL when a keyword has no match there, so that totals always compare whole lists.
    """
    entry = lambda keyword, quantity: F.struct(F.lit(keyword).alias("keyword"), F.lit(quantity).cast("int").alias("quantity"))
    offers = priced_offers(catalog).filter("price > 0").select("store_name", "product_name", "price", "external_store_sku")
    matches = F.array_compact(F.array(*[F.when(name_matches(F.col("product_name"), k), F.lit(k)) for k in wanted]))
    order = F.struct("price", "product_name", F.col("external_store_sku").isNull(), "external_store_sku")
    best = offers.withColumn("keyword", F.explode(matches)).groupBy("store_name", "keyword").agg(
        F.min_by(F.struct("product_name", "price"), order).alias("best")
    )
    lines = catalog.supermarkets.select(F.col("name").alias("store_name")).distinct()
    lines = lines.withColumn("line", F.explode(F.array(*[entry(k, n) for k, n in wanted.items()]))).select("store_name", "line.*")
    lines = lines.join(best, ["store_name", "keyword"], "left").select(
        "store_name", "keyword", "quantity", "best.product_name", "best.price",
        (F.col("quantity") * F.col("best.price")).cast("decimal(22,2)").alias("line_cost"),
    )
    store = Window.partitionBy("store_name")
    whole = F.count("line_cost").over(store) == len(wanted)
    return lines.withColumn("store_total", F.when(whole, F.sum("line_cost").over(store)).cast("decimal(22,2)"))


def nutrient_amounts(catalog: Catalog, nutrients: list[str]) -> DataFrame:
    """store_product_id, nutrient (as slug) and amount per 100 g or ml, for ``nutrients`` given as slugs.

    Spelling variants of a name count as one nutrient, of which the first entry of a document holds. Amounts are the decimal
    number that an entry's text starts with; entries without one give no row.
    """
    facts = nutrition_facts(catalog).withColumn("nutrient", coop_slug(F.col("nutrient"))).filter(F.col("nutrient").isin(nutrients))
    first = facts.groupBy("store_product_id", "nutrient").agg(F.min_by(F.struct("amount"), "position").alias("first"))
    number = F.regexp_extract(F.col("first.amount"), r"^[0-9]+(?:[.,][0-9]+)?", 0)
    amount = F.translate(number, ",", ".").try_cast("double")
    return first.select("store_product_id", "nutrient", amount.alias("amount")).filter("amount is not null")


def measured_offers(catalog: Catalog) -> DataFrame:
    """Offers with a unit price above zero per weight or volume; ``size`` is that unit in grams or millilitres."""
    size = F.create_map(*[F.lit(x) for pair in UNIT_SIZES.items() for x in pair])
    units = catalog.units.select(F.col("unit_id").alias("u_id"), F.try_element_at(size, F.col("name")).alias("size")).filter("size is not null")
    offers = priced_offers(catalog).filter("unit_price > 0")
    return offers.join(units, F.col("unit_id") == F.col("u_id")).select("store_product_id", "store_name", "product_name", "unit_price", "size")


def nutrient_for_money(catalog: Catalog, nutrient: str = "protein") -> DataFrame:
    """How much of ``nutrient`` each offer gives per krona of its unit price."""
    df = measured_offers(catalog).join(nutrient_amounts(catalog, [nutrient]), "store_product_id")
    per_krona = F.col("amount") * F.col("size") / 100 / F.col("unit_price").cast("double")
    return df.select("store_product_id", "store_name", "product_name", "amount", "unit_price", per_krona.alias("per_krona"))
