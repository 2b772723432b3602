"""Price levels over time: what every offer cost at the end of each week, and the figures drawn from that."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.catalog import Catalog
from pricelake.plans.analytics import priced_offers


def week_of(time: F.Column) -> F.Column:
    """The Monday that starts the week of ``time``."""
    return F.to_date(F.date_trunc("week", time))


def weekly_prices(catalog: Catalog) -> DataFrame:
    """One row per offer and week of its presence, with the price in effect when the week ends.

    A history row holds the values before a change, so a week's price is that of the first change after its end; without
    one, the current price. History is first reduced to one change per offer and week, so an offer with very many changes
    weighs no more than others, and its weeks are then read off that short list.
    """
    # The last week that ends before the change. A change at midnight on Monday is not after that moment.
    before = F.date_sub(week_of(F.timestamp_micros(F.unix_micros("recorded_at") - 1)), 7)
    changes = catalog.history.groupBy("store_product_id", before.alias("week")).agg(
        F.min_by(F.struct("price"), F.struct("recorded_at", "history_id")).alias("was")
    )
    changes = changes.groupBy(F.col("store_product_id").alias("changed_id")).agg(
        F.array_sort(F.collect_list(F.struct("week", F.col("was.price").alias("price")))).alias("changes")
    )
    offers = priced_offers(catalog).select(
        "store_product_id", "store_name", "product_id", "p_cat", "price",
        week_of(F.col("first_seen_at")).alias("first_week"), week_of(F.col("last_seen_at")).alias("last_week"),
    )
    offers = offers.filter("first_week <= last_week").join(changes, F.col("store_product_id") == F.col("changed_id"), "left")
    offers = offers.withColumn("week_start", F.explode(F.expr("sequence(first_week, last_week, interval 7 days)")))
    later = F.filter("changes", lambda c: c["week"] >= F.col("week_start"))
    price = F.when(F.size(later) > 0, F.try_element_at(later, F.lit(1))["price"]).otherwise(F.col("price"))
    return offers.select(
        "store_name", "week_start", "store_product_id", "product_id", F.col("p_cat").alias("category_id"), price.alias("price")
    )


def price_index_per_store_week(catalog: Catalog) -> DataFrame:
    """Per store and week, the cost of the products it priced in all of its weeks, relative to its first week.

    A product's price is the lowest above zero among the store's offers of it.
    """
    prices = weekly_prices(catalog).filter("price > 0").groupBy("store_name", "product_id", "week_start").agg(F.min("price").alias("price"))
    prices = prices.withColumn("weeks", F.count(F.lit(1)).over(Window.partitionBy("store_name", "product_id")))
    span = priced_offers(catalog).filter("first_seen_at is not null and last_seen_at is not null").groupBy("store_name").agg(
        (F.datediff(week_of(F.max("last_seen_at")), week_of(F.min("first_seen_at"))) / 7 + 1).cast("long").alias("all_weeks")
    )
    basket = prices.join(F.broadcast(span), "store_name").filter("weeks = all_weeks")  # one row per store name
    costs = basket.groupBy("store_name", "week_start").agg(F.count(F.lit(1)).alias("basket_size"), F.sum("price").alias("basket_cost"))
    first = F.first("basket_cost").over(Window.partitionBy("store_name").orderBy("week_start"))
    index = 100 * F.col("basket_cost").cast("double") / first.cast("double")
    return costs.select("store_name", "week_start", "basket_size", "basket_cost", index.alias("price_index"))


def price_quantiles_by_store_week(catalog: Catalog) -> DataFrame:
    """Median and 90th percentile of the offers' prices per store, category and week; both are prices that occurred."""
    prices = weekly_prices(catalog).filter("price is not null")
    names = catalog.categories.select("category_id", F.col("name").alias("category"))
    key = ["store_name", "category_id", "category", "week_start"]
    counts = prices.join(names, "category_id").groupBy(*key, "price").agg(F.count(F.lit(1)).alias("n"))
    # Few prices differ within a week and category, so ranks are running counts over distinct prices.
    counts = counts.withColumn("upto", F.sum("n").over(Window.partitionBy(*key).orderBy("price")))
    counts = counts.withColumn("offers", F.sum("n").over(Window.partitionBy(*key)))
    at = lambda tenths: F.min(F.when(10 * F.col("upto") >= tenths * F.col("offers"), F.col("price")))
    return counts.groupBy(*key).agg(F.sum("n").alias("offers"), at(5).alias("median_price"), at(9).alias("p90_price")).select(
        "store_name", "category_id", "category", "week_start", "offers", "median_price", "p90_price"
    )
