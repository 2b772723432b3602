"""Price and assortment analytics over the catalogue.

Per-offer and per-product questions are keyed aggregates (``min_by``,
``max_by``, conditional ``min``), which combine map-side, so a heavily
observed offer or product never gathers in one task. Ordered comparisons
along an offer's history go through ``neighbour``, which splits hot offers
into time buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.catalog import Catalog
from pricelake.functions.text import ascii_fold
from pricelake.operators.skew import DEFAULT_HOT_SHARE, ordered_neighbours

# Stores that get their own column in the cross-store price matrix.
MATRIX_STORES = ("coop", "hemkop", "ica", "mathem", "willys")


def priced_offers(catalog: Catalog) -> DataFrame:
    """Offers joined to product and store (inner), with names."""
    sm = catalog.supermarkets.select(F.col("supermarket_id").alias("sm_id"), F.col("name").alias("store_name"))
    p = catalog.products.select(
        F.col("product_id").alias("p_id"), F.col("name").alias("product_name"), F.col("category_id").alias("p_cat")
    )
    o = catalog.store_products
    return o.join(p, o["product_id"] == p["p_id"], "inner").join(sm, o["supermarket_id"] == sm["sm_id"], "inner")


def known_history(catalog: Catalog) -> DataFrame:
    """History rows whose offer exists."""
    offers = catalog.store_products.select(F.col("store_product_id").alias("o_id"))
    h = catalog.product_availability_history
    return h.join(offers, h["store_product_id"] == offers["o_id"], "left_semi")


def cross_store_price_matrix(catalog: Catalog, stores=MATRIX_STORES) -> DataFrame:
    """Products offered by at least two stores, each store's lowest price in its own column."""
    df = priced_offers(catalog)
    per_store = df.groupBy("p_id", "product_name", "store_name").agg(F.min("price").alias("min_price"))
    pos = F.when(F.col("min_price").isNotNull(), F.struct("min_price", "store_name"))
    out = per_store.groupBy("p_id", "product_name").agg(
        F.count_distinct("store_name").alias("n_stores"),
        *[F.min(F.when(F.col("store_name") == F.lit(s), F.col("min_price"))).alias(s) for s in stores],
        F.min_by(F.col("store_name"), pos).alias("cheapest_store"),
    )
    return out.filter(F.col("n_stores") >= 2).select(
        F.col("p_id").alias("product_id"), "product_name", *stores, "cheapest_store"
    )


def price_drops(catalog: Catalog, min_drop: float = 0.10) -> DataFrame:
    """Offers priced at least ``min_drop`` below their last recorded earlier price."""
    h = catalog.product_availability_history.filter(F.col("price").isNotNull())
    last = h.groupBy(F.col("store_product_id").alias("h_id")).agg(
        F.max_by("price", F.struct("recorded_at", "history_id")).alias("previous_price")
    )
    df = priced_offers(catalog).filter(F.col("price").isNotNull())
    df = df.join(last, df["store_product_id"] == last["h_id"], "inner").filter(F.col("previous_price") > 0)
    share = (F.col("previous_price") - F.col("price")) / F.col("previous_price")
    return df.filter(share >= F.lit(min_drop)).select(
        "store_product_id", "store_name", "product_name", "previous_price", "price",
        share.cast("double").alias("drop_share"),
    )


def price_quantiles_by_category(catalog: Catalog, accuracy: int = 10000) -> DataFrame:
    """Exact offer count and approximate median and 90th percentile price per category."""
    cats = catalog.categories.select(F.col("category_id").alias("c_id"), F.col("name").alias("category"))
    products = catalog.products.select(F.col("product_id").alias("p_id"), F.col("category_id").alias("p_cat"))
    offers = catalog.store_products.filter(F.col("price").isNotNull())
    df = offers.join(products, offers["product_id"] == products["p_id"]).join(cats, F.col("p_cat") == cats["c_id"])
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    out = df.groupBy("c_id", "category").agg(F.count(F.lit(1)).alias("offer_count"), q.alias("q"))
    return out.select(
        F.col("c_id").alias("category_id"), "category", "offer_count",
        F.col("q")[0].cast("decimal(12,2)").alias("median_price"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90_price"),
    )


def cheapest_offer_per_product(catalog: Catalog) -> DataFrame:
    """Per product: the lowest price, the store offering it and how many priced offers there are."""
    df = priced_offers(catalog).filter(F.col("price").isNotNull())
    order = F.struct(
        "price", "store_name", F.col("external_store_sku").isNull(), "external_store_sku"
    )
    out = df.groupBy("p_id", "product_name").agg(
        F.min("price").alias("price"),
        F.min_by(F.struct("store_name", "currency_code", "url"), order).alias("w"),
        F.count(F.lit(1)).alias("offer_count"),
    )
    return out.select(
        F.col("p_id").alias("product_id"), "product_name", F.col("w.store_name").alias("store_name"), "price",
        F.col("w.currency_code").alias("currency_code"), F.col("w.url").alias("url"), "offer_count",
    )


def price_spread_per_product(catalog: Catalog) -> DataFrame:
    """Lowest and highest price of products whose priced offers span two or more stores."""
    df = priced_offers(catalog).filter(F.col("price").isNotNull())
    out = df.groupBy("p_id", "product_name").agg(
        F.count_distinct("store_name").alias("store_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).filter(F.col("store_count") >= 2)
    spread = (F.col("max_price") - F.col("min_price")).cast("decimal(12,2)")
    return out.select(
        F.col("p_id").alias("product_id"), "product_name", "store_count", "min_price", "max_price",
        spread.alias("spread"),
        F.when(F.col("min_price") > 0, (spread / F.col("min_price")).cast("double")).alias("spread_ratio"),
    )


def store_overlap(catalog: Catalog) -> DataFrame:
    """For each pair of stores, the number of products both offer.

    Each product is reduced to the sorted set of stores offering it; products
    are then counted per distinct store set, so the pair expansion runs over
    store sets (at most one per combination of stores), not over products.
    """
    df = priced_offers(catalog).select("p_id", "store_name").distinct()
    sets = df.groupBy("p_id").agg(F.array_sort(F.collect_set("store_name")).alias("stores"))
    per_set = sets.groupBy("stores").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_set.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size("stores") - 1),
                    lambda i: F.transform(
                        F.slice("stores", i + 2, F.size("stores")),
                        lambda b: F.struct(F.element_at("stores", i + 1).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("pair"),
        "n",
    ).filter(F.col("pair").isNotNull())
    shared = pairs.groupBy(F.col("pair.a").alias("store_a"), F.col("pair.b").alias("store_b")).agg(
        F.sum("n").alias("shared_products")
    )
    names = catalog.supermarkets.select(F.array_sort(F.collect_set("name")).alias("names"))
    all_pairs = names.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size("names") - 1),
                    lambda i: F.transform(
                        F.slice("names", i + 2, F.size("names")),
                        lambda b: F.struct(F.element_at("names", i + 1).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("pair")
    ).filter(F.col("pair").isNotNull()).select(F.col("pair.a").alias("store_a"), F.col("pair.b").alias("store_b"))
    out = all_pairs.join(shared, ["store_a", "store_b"], "left")
    return out.select("store_a", "store_b", F.coalesce("shared_products", F.lit(0)).cast("long").alias("shared_products"))


def price_as_of(catalog: Catalog, as_of: dt.datetime) -> DataFrame:
    """Each offer's price, unit price and status in effect at ``as_of``.

    History rows hold the values before a change, so the values in effect are
    those of the first change after ``as_of``; without one, the current values.
    """
    ts = F.lit(as_of).cast("timestamp")
    after = known_history(catalog).filter(F.col("recorded_at") > ts)
    first_after = after.groupBy(F.col("store_product_id").alias("h_id")).agg(
        F.min_by(
            F.struct("price", "unit_price", "availability_status_id"), F.struct("recorded_at", "history_id")
        ).alias("h")
    )
    offers = catalog.store_products.filter(F.col("first_seen_at") <= ts)
    df = offers.join(first_after, offers["store_product_id"] == first_after["h_id"], "left")
    has = F.col("h_id").isNotNull()
    return df.select(
        "store_product_id",
        F.when(has, F.col("h.price")).otherwise(F.col("price")).alias("price"),
        F.when(has, F.col("h.unit_price")).otherwise(F.col("unit_price")).alias("unit_price"),
        F.when(has, F.col("h.availability_status_id")).otherwise(F.col("availability_status_id")).alias(
            "availability_status_id"
        ),
    )


def price_intervals(catalog: Catalog, hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Consecutive validity intervals of each offer's values, from its change history.

    Interval ``i`` ends at change ``i`` and carries that change's (earlier)
    values; it starts at the previous change, or at first-seen for the first.
    A final open interval carries the current values.
    """
    h = known_history(catalog).select(
        "store_product_id", "history_id", "recorded_at", "price", "unit_price", "availability_status_id"
    )
    ordered = ordered_neighbours(h, "store_product_id", "recorded_at", "history_id", ["recorded_at"], hot_share)
    counts = h.groupBy(F.col("store_product_id").alias("c_id")).agg(
        F.count(F.lit(1)).alias("n"), F.max_by("recorded_at", F.struct("recorded_at", "history_id")).alias("last_at")
    )
    offers = catalog.store_products.select(
        F.col("store_product_id").alias("o_id"), "first_seen_at", F.col("price").alias("cur_price"),
        F.col("unit_price").alias("cur_unit_price"), F.col("availability_status_id").alias("cur_status"),
    )
    closed = ordered.join(offers, ordered["store_product_id"] == offers["o_id"], "inner").select(
        "store_product_id",
        F.when(F.col("prev").isNull(), F.col("first_seen_at")).otherwise(F.col("prev.recorded_at")).alias(
            "valid_from"
        ),
        F.col("recorded_at").alias("valid_to"),
        "price", "unit_price", "availability_status_id", F.col("ordinal").cast("int").alias("interval_no"),
    )
    final = offers.join(counts, offers["o_id"] == counts["c_id"], "left").select(
        F.col("o_id").alias("store_product_id"),
        F.coalesce(F.col("last_at"), F.col("first_seen_at")).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.col("cur_price").alias("price"), F.col("cur_unit_price").alias("unit_price"),
        F.col("cur_status").alias("availability_status_id"),
        (F.coalesce(F.col("n"), F.lit(0)) + 1).cast("int").alias("interval_no"),
    )
    return closed.unionByName(final)


def price_changes_per_store_week(catalog: Catalog, hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Recorded changes, changed offers and price changes per store and ISO week (Monday start).

    A history row is a price change when its price differs from the offer's
    next state: the next history row, else the offer's current price.
    """
    sm = catalog.supermarkets.select(F.col("supermarket_id").alias("sm_id"), F.col("name").alias("store_name"))
    offers = catalog.store_products.select(
        F.col("store_product_id").alias("o_id"), F.col("supermarket_id"), F.col("price").alias("cur_price")
    )
    offers = offers.join(sm, offers["supermarket_id"] == sm["sm_id"], "inner")
    h = catalog.product_availability_history.select("store_product_id", "history_id", "recorded_at", "price")
    h = h.join(offers, h["store_product_id"] == offers["o_id"], "inner")
    ordered = ordered_neighbours(h, "store_product_id", "recorded_at", "history_id", ["price"], hot_share)
    next_price = F.when(F.col("next").isNull(), F.col("cur_price")).otherwise(F.col("next.price"))
    df = ordered.select(
        "store_name", "store_product_id",
        F.to_date(F.date_trunc("week", F.col("recorded_at"))).alias("week_start"),
        (~F.col("price").eqNullSafe(next_price)).alias("price_changed"),
    )
    return df.groupBy("store_name", "week_start").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("store_product_id").alias("offers_changed"),
        F.count_if("price_changed").alias("price_changes"),
    )


def offer_status_counts(catalog: Catalog) -> DataFrame:
    """Current offers and priced offers per store and availability status."""
    sm = catalog.supermarkets.select(F.col("supermarket_id").alias("sm_id"), F.col("name").alias("store_name"))
    sts = catalog.availability_statuses.select(
        F.col("availability_status_id").alias("as_id"), F.col("name").alias("availability")
    )
    o = catalog.store_products
    df = o.join(sm, o["supermarket_id"] == sm["sm_id"], "inner").join(
        sts, o["availability_status_id"] == sts["as_id"], "left"
    )
    return df.groupBy("store_name", "availability").agg(
        F.count(F.lit(1)).alias("offers"), F.count("price").alias("priced")
    )


def unit_price_leaders(catalog: Catalog) -> DataFrame:
    """Per category and unit, the offer with the lowest positive unit price."""
    cats = catalog.categories.select(F.col("category_id").alias("c_id"), F.col("name").alias("category"))
    units = catalog.units.select(F.col("unit_id").alias("u_id"), F.col("abbreviation").alias("unit_abbrev"))
    df = priced_offers(catalog).filter(F.col("unit_price") > 0)
    df = df.join(cats, df["p_cat"] == cats["c_id"], "inner").join(units, df["unit_id"] == units["u_id"], "inner")
    order = F.struct(
        "unit_price", F.col("store_name").isNull(), "store_name", F.col("product_name").isNull(), "product_name",
        F.col("external_store_sku").isNull(), "external_store_sku",
    )
    out = df.groupBy("c_id", "category", "unit_abbrev").agg(
        F.min_by(F.struct("unit_price", "store_name", "product_name", "price"), order).alias("w")
    )
    return out.select(
        F.col("c_id").alias("category_id"), "category", "unit_abbrev", F.col("w.unit_price").alias("unit_price"),
        F.col("w.store_name").alias("store_name"), F.col("w.product_name").alias("product_name"),
        F.col("w.price").alias("price"),
    )


def category_counts_all_stores(catalog: Catalog) -> DataFrame:
    """Offer counts per store, category and parent category, all stores in one pass."""
    cats = catalog.categories.select(
        F.col("category_id").alias("c_id"), F.col("name").alias("category"), F.col("parent_category_id").alias("c_parent")
    )
    parents = catalog.categories.select(F.col("category_id").alias("pc_id"), F.col("name").alias("parent_category"))
    df = priced_offers(catalog)
    df = df.join(cats, df["p_cat"] == cats["c_id"], "inner").join(
        parents, F.col("c_parent") == parents["pc_id"], "left"
    )
    return df.groupBy("store_name", "category", "parent_category").agg(F.count(F.lit(1)).alias("offer_count"))


def stale_offers(catalog: Catalog, days: int = 7) -> DataFrame:
    """Offers not seen for more than ``days`` before their store's latest observation."""
    df = priced_offers(catalog).filter(F.col("last_seen_at").isNotNull())
    latest = catalog.store_products.groupBy(F.col("supermarket_id").alias("l_sm")).agg(
        F.max("last_seen_at").alias("latest")
    )
    df = df.join(latest, df["supermarket_id"] == latest["l_sm"], "inner")
    df = df.filter(F.col("last_seen_at") < F.col("latest") - F.make_dt_interval(F.lit(days)))
    behind = F.floor((F.unix_micros("latest") - F.unix_micros("last_seen_at")) / F.lit(86_400_000_000))
    return df.select(
        "store_product_id", "store_name", "product_name", "external_store_sku", "last_seen_at",
        behind.cast("int").alias("days_behind"),
    )


def match_key(name: F.Column) -> F.Column:
    """A product name with case, spacing and accents folded away.

    Accents are removed by NFKD decomposition, which also makes composed and
    decomposed spellings of the same letter equal. A name with nothing left
    after folding (for example in a non-Latin script) keeps its own text.
    """
    folded = F.trim(F.regexp_replace(F.lower(ascii_fold(name)), r"\s+", " "))
    return F.when(folded != F.lit(""), folded).otherwise(name)


def product_match_candidates(catalog: Catalog, offered: DataFrame | None = None) -> DataFrame:
    """Products of one category whose names agree once case, spacing and accents are folded.

    Offers are shared by stores only through an exact (name, category), so a
    product spelled differently by two feeds becomes two products. Each
    product of a group of two or more is one row, with the stores offering
    it; groups are counted with a keyed aggregate and joined back, so no
    pairs are formed inside a group. ``offered`` gives the (product_id,
    supermarket_id) pairs to report stores from; by default the catalogue's
    offers.
    """
    products = catalog.products.select(
        "product_id", "name", "category_id", match_key(F.col("name")).alias("match_key")
    )
    groups = (
        products.groupBy("match_key", "category_id")
        .agg(F.count(F.lit(1)).alias("group_products"), F.count_distinct("name").alias("group_names"))
        .filter(F.col("group_products") >= 2)
        .select(F.col("match_key").alias("g_key"), F.col("category_id").alias("g_cat"), "group_products", "group_names")
    )
    members = products.join(
        groups, (products["match_key"] == groups["g_key"]) & products["category_id"].eqNullSafe(groups["g_cat"]), "inner"
    )
    sm = catalog.supermarkets.select(F.col("supermarket_id").alias("sm_id"), F.col("name").alias("store_name"))
    offered = catalog.store_products if offered is None else offered
    offers = offered.select(F.col("product_id").alias("o_pid"), "supermarket_id")
    stores = (
        offers.join(sm, offers["supermarket_id"] == sm["sm_id"], "inner")
        .groupBy("o_pid")
        .agg(F.array_sort(F.collect_set("store_name")).alias("stores"))
    )
    out = members.join(stores, members["product_id"] == stores["o_pid"], "left")
    return out.select(
        "category_id", "match_key", "product_id", "name",
        F.coalesce(F.col("stores"), F.array().cast("array<string>")).alias("stores"),
        "group_products", "group_names",
    )
