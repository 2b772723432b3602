"""Batch loading of item observations into a new catalogue version.

The whole load is: clean, validate, resolve keys (adding dimensions), attach
keys to items, upsert offers, derive change history, then write the new
version under a new folder, never the one being read. History rows are
appended: the version stores its own new rows and lists the earlier parts. Rejected rows go to a
quarantine table with their reason. Cleaned items and keyed items are cut
from their lineage with reliable checkpoints, since several outputs read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.catalog import Catalog
from pricelake.operators import offers as off
from pricelake.operators.clean import accepted_items, clean_items, rejected_items, validate_items
from pricelake.operators.skew import DEFAULT_HOT_SHARE
from pricelake.sources.catalog_io import write_catalog

COUNT_COLUMNS = ("store", "items", "rejected", "stale", "applied", "new_offers", "changed_offers", "history_rows")


@dataclass(frozen=True)
class LoadResult:
    """A computed load: the new catalogue and the frames that explain it."""

    catalog: Catalog
    validated: DataFrame
    keyed: DataFrame
    changes: DataFrame
    resolution: off.Resolution

    def counts(self) -> DataFrame:
        return load_counts(self.validated, self.keyed, self.changes)

    def rejected(self) -> DataFrame:
        return rejected_items(self.validated)


def validated_feed(items: DataFrame, dedup: bool = True) -> DataFrame:
    return validate_items(clean_items(items, dedup=dedup))


def keyed_load(
    catalog: Catalog,
    items: DataFrame,
    hot_share: float = DEFAULT_HOT_SHARE,
    checkpoint: bool = True,
    keep_dimensions: bool = False,
) -> tuple[DataFrame, off.Resolution, DataFrame]:
    """Validated items, key resolution and keyed items of a load.

    With ``checkpoint`` the three frames every output reads (validated items,
    resolved keys, keyed items) are cut from their lineage once, so the
    outputs do not clean the feed or resolve keys again. ``keep_dimensions``
    also keeps the added dimension rows, which pays off when the whole
    catalogue is written.
    """
    validated = validated_feed(items)
    if checkpoint:
        validated = validated.checkpoint()
    accepted = accepted_items(validated)
    resolution = off.resolve_keys(catalog, accepted, hot_share, checkpoint)
    if checkpoint:
        resolution = resolution.materialised(dimensions=keep_dimensions)
    keyed = off.keyed_items(accepted, resolution)
    if checkpoint:
        keyed = keyed.checkpoint()
    return validated, resolution, keyed


def load_offers(catalog: Catalog, items: DataFrame, hot_share: float = DEFAULT_HOT_SHARE) -> Catalog:
    """The catalogue with offers and dimensions after loading ``items``; history is neither computed nor extended."""
    _, resolution, keyed = keyed_load(catalog, items, hot_share, keep_dimensions=True)
    with_dims = resolution.dimensions(catalog)
    return with_dims.with_tables(store_products=off.upsert_offers(with_dims, keyed))


def plan_load(
    catalog: Catalog,
    items: DataFrame,
    hot_share: float = DEFAULT_HOT_SHARE,
    hot_bucket_seconds: int = 3600,
    checkpoint: bool = True,
) -> LoadResult:
    """Compute the catalogue after loading ``items``; nothing is written."""
    validated, resolution, keyed = keyed_load(catalog, items, hot_share, checkpoint, keep_dimensions=True)
    with_dims = resolution.dimensions(catalog)
    offers = off.upsert_offers(with_dims, keyed)
    changes = off.capture_changes(keyed, hot_bucket_seconds)
    if checkpoint:
        changes = changes.checkpoint()
    new_catalog = with_dims.with_tables(store_products=offers).append_history(off.history_rows(changes, with_dims))
    return LoadResult(new_catalog, validated, keyed, changes, resolution)


def load_counts(validated: DataFrame, keyed: DataFrame, changes: DataFrame) -> DataFrame:
    """Per store: items, rejected, stale, applied, new and changed offers, history rows."""
    seen = validated.groupBy("store").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    applied = keyed.groupBy("store").agg(
        F.count_if(F.col("stale")).alias("stale"),
        F.count_if(~F.col("stale")).alias("applied"),
        F.count_distinct(F.when(F.col("is_new_offer"), F.col("store_product_id"))).alias("new_offers"),
        F.count_distinct(F.when(~F.col("is_new_offer") & ~F.col("stale"), F.col("store_product_id"))).alias(
            "changed_offers"
        ),
    )
    hist = changes.groupBy("store").agg(F.count(F.lit(1)).alias("history_rows"))
    out = seen.join(applied, "store", "left").join(hist, "store", "left")
    return out.select(
        "store", "items", "rejected",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS[3:]],
    )


def ingest_batch(
    catalog: Catalog,
    items: DataFrame,
    output_folder: str,
    hot_share: float = DEFAULT_HOT_SHARE,
    hot_bucket_seconds: int = 3600,
) -> DataFrame:
    """Load ``items`` into ``catalog`` and write the new version to ``output_folder``.

    Writes ``<output_folder>/catalog`` (nine tables), ``rejected_items`` (the
    quarantine, with reason) and ``load_counts``; returns the counts as read
    back from storage.
    """
    result = plan_load(catalog, items, hot_share, hot_bucket_seconds)
    write_catalog(result.catalog, f"{output_folder}/catalog")
    result.rejected().select("seq", "store", "run_id", "observed_at", "reason").write.parquet(
        f"{output_folder}/rejected_items.parquet"
    )
    spark = items.sparkSession
    result.counts().coalesce(1).write.parquet(f"{output_folder}/load_counts.parquet")
    return spark.read.parquet(f"{output_folder}/load_counts.parquet")
