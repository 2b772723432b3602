"""Cleaning and validation of item observations.

``clean_items`` turns the text fields of the feed into typed values in a
single projection; ``validate_items`` adds the first failing rule as the
reason. Neither shuffles apart from removing repeated deliveries, which are
exact copies sharing ``seq``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.amounts import read_amount, stored_amount, too_large
from pricelake.functions.jsontext import json_kind, nonempty
from pricelake.functions.text import CURRENCY_ALIASES, currency_code

# Stores whose availability flag means "sold out" when true.
OUT_OF_STOCK_FLAG_STORES = ("hemkop", "willys")

CLEAN_COLUMNS = (
    "seq", "store", "observed_at", "name", "category", "subcategory", "sku", "url", "price",
    "unit_price", "unit_quantity", "unit_name", "unit_abbrev", "currency_code", "quantity_type",
    "availability", "nutrition", "overflow",
)

#: Amount columns of the feed with the decimals they are stored with.
AMOUNTS = {"price": 2, "unit_price": 4, "unit_quantity": 4}

REASONS = ("missing_name", "overflow", "negative_price", "negative_unit_price", "bad_unit_quantity")


def distinct_observations(items: DataFrame) -> DataFrame:
    """One row per ``seq``: repeated deliveries are identical, so any copy will do."""
    return items.dropDuplicates(["seq"])


def availability_text(raw: Column, store: Column, flag_stores=OUT_OF_STOCK_FLAG_STORES) -> Column:
    """Availability JSON text to a status name.

    true/false give available/unavailable (the other way round for stores
    that send an out-of-stock flag); a string gives its text; an object its
    first non-empty code, description or descriptionShort, else its JSON
    text; JSON null gives NULL; any other value stays as its text.
    """
    v = F.try_parse_json(raw)
    kind = json_kind(raw)
    flag = F.try_variant_get(v, "$", "boolean")
    negate = store.isin(*flag_stores) if flag_stores else F.lit(False)
    as_bool = F.when(flag != negate, F.lit("available")).otherwise(F.lit("unavailable"))
    from_object = F.coalesce(
        nonempty(F.try_variant_get(v, "$.code", "string")),
        nonempty(F.try_variant_get(v, "$.description", "string")),
        nonempty(F.try_variant_get(v, "$.descriptionShort", "string")),
        F.trim(raw),
    )
    return (
        F.when(raw.isNull(), F.lit(None))
        .when(v.isNull(), raw)
        .when(kind.isin("t", "f"), as_bool)
        .when(kind == '"', F.try_variant_get(v, "$", "string"))
        .when(kind == "{", from_object)
        .when(kind == "n", F.lit(None))
        .otherwise(F.trim(raw))
    )


def clean_items(
    items: DataFrame,
    flag_stores=OUT_OF_STOCK_FLAG_STORES,
    dedup: bool = True,
    currency_aliases: Mapping[str, str] = CURRENCY_ALIASES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed items, one per ``seq``, with ``overflow`` set for amounts too large to store.

    ``currency_aliases`` maps upper-case spellings that are not three letters to currency codes. ``keep`` names feed columns
    to carry along as they are.

    ``run_id`` and the raw ``price_text`` are carried beside the cleaned
    columns for per-run reporting and quarantine. A stream removes repeated
    deliveries in its own state store and passes ``dedup=False``.
    """
    unit_name = nonempty(F.col("unit_quantity_name"))
    unit_abbrev = nonempty(F.col("unit_quantity_abbrev"))
    source = distinct_observations(items) if dedup else items
    # Amounts are read in a step of their own, so that the columns derived from them do not parse the text again.
    source = source.withColumns({f"read_{name}": read_amount(F.col(name), scale) for name, scale in AMOUNTS.items()})
    stored = {name: stored_amount(F.col(f"read_{name}"), scale).alias(name) for name, scale in AMOUNTS.items()}
    overflow = reduce(or_, [too_large(F.col(f"read_{name}"), scale) for name, scale in AMOUNTS.items()])
    return source.select(
        "seq", "store", "observed_at", "name", "category", "subcategory",
        F.col("product_id").alias("sku"),
        "url",
        *stored.values(),
        F.coalesce(unit_name, unit_abbrev).alias("unit_name"),
        F.coalesce(unit_abbrev, unit_name).alias("unit_abbrev"),
        currency_code(F.col("currency"), currency_aliases).alias("currency_code"),
        "quantity_type",
        availability_text(F.col("availability"), F.col("store"), flag_stores).alias("availability"),
        "nutrition",
        overflow.alias("overflow"),
        "run_id",
        F.col("price").alias("price_text"),
        *keep,
    )


def rejection_reason(df: DataFrame) -> Column:
    name = F.col("name")
    return (
        F.when(name.isNull() | (name == ""), F.lit("missing_name"))
        .when(F.col("overflow"), F.lit("overflow"))
        .when(F.col("price") < 0, F.lit("negative_price"))
        .when(F.col("unit_price") < 0, F.lit("negative_unit_price"))
        .when(F.col("unit_quantity") <= 0, F.lit("bad_unit_quantity"))
    )


def validate_items(cleaned: DataFrame) -> DataFrame:
    """Cleaned items with ``reason`` (first failing rule, else NULL) and ``accepted``."""
    return cleaned.withColumn("reason", rejection_reason(cleaned)).withColumn(
        "accepted", F.col("reason").isNull()
    )


def accepted_items(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("accepted"))


def rejected_items(validated: DataFrame) -> DataFrame:
    return validated.filter(~F.col("accepted"))
