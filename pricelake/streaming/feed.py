"""Streams over landed feed files, and the per-micro-batch catalogue load.

Every stream reads Parquet feed files as they land and counts repeated
deliveries once, also when a copy lands in a later micro-batch. The catalogue
stream looks them up in its log of seen rows, which is stored by range of
``seq``: a batch reads only the ranges it touches, and the stream itself keeps
no state. The other streams remove them with ``dropDuplicates("seq")``.

The catalogue stream applies each micro-batch with ``foreachBatch`` exactly
as a batch load, to the version the previous micro-batch committed. Offers are
stored in buckets, of which a version writes only those with changed offers
and refers to earlier versions for the rest. Each
version appends its own history part; once a version would list
``max_history_parts`` parts, its history is written as one part instead. Micro-
batch ``n`` writes only under its own ``epoch=n`` folders (overwriting them if
it is replayed after a failure) and then appends a commit row, so a replay
or a restart from the checkpoint never applies anything twice; rows at or
below an offer's ``last_seq`` are stale in any case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators import offers as off
from pricelake.operators.clean import distinct_observations, rejected_items
from pricelake.operators.skew import DEFAULT_HOT_SHARE
from pricelake.plans.ingest import COUNT_COLUMNS, LoadResult, plan_load, validated_feed
from pricelake.plans.reports import OFFER_IDENTITY
from pricelake.schemas import FEED_ITEMS
from pricelake.sources.catalog_io import (
    offer_bucket,
    offer_buckets,
    read_catalog,
    read_offer_buckets,
    write_by_date,
    write_catalog,
    write_offer_buckets,
)


def feed_stream(
    spark: SparkSession,
    source: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    dedup: bool = True,
) -> DataFrame:
    """Feed rows of the Parquet files landing in ``source``; with ``dedup``, each ``seq`` once."""
    reader = spark.readStream.schema(FEED_ITEMS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(source)
    return rows.dropDuplicates(["seq"]) if dedup else rows


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


@dataclass(frozen=True)
class CatalogStream:
    """Where a catalogue stream keeps its versions, logs and commit table."""

    initial_catalog: str
    output_root: str
    hot_share: float = DEFAULT_HOT_SHARE
    # A version whose history has this many parts is written with its history as one part.
    max_history_parts: int = 64
    # Parts that offers are stored in, and feed positions that share a folder in the log of seen rows.
    offer_buckets: int = 64
    seen_range: int = 1 << 24

    @property
    def commits_path(self) -> str:
        return f"{self.output_root}/commits"

    def version_path(self, epoch: int) -> str:
        return f"{self.output_root}/versions/epoch={epoch}"

    def committed(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        commits = _read_or_none(spark, self.commits_path)
        if commits is None:
            return None
        if before is not None:
            commits = commits.filter(F.col("epoch") < before)
        return commits.select("epoch").distinct()

    def latest_version(self, spark: SparkSession, before: int | None = None) -> str:
        """Folder of the newest committed catalogue (before ``before``), else the initial one."""
        commits = self.committed(spark, before)
        latest = None if commits is None else commits.agg(F.max("epoch")).first()[0]
        return self.initial_catalog if latest is None else f"{self.version_path(latest)}/catalog"

    def _seq_range(self) -> Column:
        return F.floor(F.col("seq") / self.seen_range).cast("long")

    def unseen(self, batch: DataFrame, epoch: int) -> DataFrame:
        """The rows of ``batch`` that no earlier micro-batch held, each once."""
        batch = distinct_observations(batch)
        seen = self._committed_log(batch.sparkSession, "seen", before=epoch)
        if seen is None:
            return batch
        # Positions rise with time, so a batch touches few ranges; only their folders are read.
        ranges = [r for (r,) in batch.select(self._seq_range()).distinct().collect()]
        return batch.join(seen.filter(F.col("seq_range").isin(ranges)).select("seq"), "seq", "left_anti")

    def _write_offers(self, result: LoadResult, version: str, folder: str) -> None:
        """Write the buckets whose offers ``result`` changes; ``version`` is the catalogue it was loaded onto."""
        spark = result.keyed.sparkSession
        kept = offer_buckets(spark, version)
        offers = result.catalog.store_products
        if kept:
            bucket = offer_bucket(F.col("store_product_id"), self.offer_buckets)
            touched = [b for (b,) in result.keyed.filter("not stale").select(bucket).distinct().collect()]
            stored = read_offer_buckets(spark, [kept.pop(b) for b in touched if b in kept])
            offers = off.upsert_offers(result.catalog.with_tables(store_products=stored), result.keyed)
        write_offer_buckets(offers, folder, self.offer_buckets, kept, mode="overwrite")

    def apply(self, batch: DataFrame, epoch: int) -> None:
        """Load one micro-batch onto the previous committed version; safe to replay."""
        spark = batch.sparkSession
        version = self.latest_version(spark, before=epoch)
        base = read_catalog(spark, version)
        if len(base.history_parts) >= self.max_history_parts:
            base = base.with_tables(product_availability_history=base.history)
        result = plan_load(base, self.unseen(batch, epoch), hot_share=self.hot_share)
        out = self.version_path(epoch)
        write_catalog(result.catalog, f"{out}/catalog", mode="overwrite", leave_out=("store_products",))
        self._write_offers(result, version, f"{out}/catalog")
        validated = result.validated
        seen = validated.select("seq", "store", "run_id", "accepted", "reason", self._seq_range().alias("seq_range"))
        seen.repartition("seq_range").write.mode("overwrite").partitionBy("seq_range").parquet(f"{self.output_root}/seen/epoch={epoch}")
        result.keyed.select(
            "seq", "store", "run_id", "store_product_id", "is_new_offer", "stale"
        ).write.mode("overwrite").parquet(f"{self.output_root}/applied/epoch={epoch}")
        quarantine = rejected_items(validated).select(
            "seq", "store", "run_id", "reason", "name", F.col("price_text").alias("price")
        ).unionByName(
            result.keyed.filter("stale").select(
                "seq", "store", "run_id", F.lit("stale").alias("reason"), "name",
                F.col("price").cast("string").alias("price"),
            )
        )
        quarantine.write.mode("overwrite").parquet(f"{self.output_root}/quarantine/epoch={epoch}")
        write_by_date(result.changes, f"{self.output_root}/changes/epoch={epoch}", mode="overwrite")
        spark.createDataFrame([(epoch,)], "epoch long").write.mode("append").parquet(self.commits_path)

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        available_now: bool = True,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
        return writer.start()

    def _committed_log(self, spark: SparkSession, name: str, before: int | None = None) -> DataFrame | None:
        log = _read_or_none(spark, f"{self.output_root}/{name}")
        commits = self.committed(spark, before)
        if log is None or commits is None:
            return None
        return log.join(commits, "epoch", "left_semi")

    def counts(self, spark: SparkSession) -> DataFrame:
        """Per-store counts over every committed micro-batch, as ``ingest_batch`` reports them."""
        seen = self._committed_log(spark, "seen")
        applied = self._committed_log(spark, "applied")
        changes = self._committed_log(spark, "changes")
        if seen is None:
            return spark.createDataFrame([], ", ".join(f"{c} {'string' if c == 'store' else 'bigint'}" for c in COUNT_COLUMNS))
        per_store = seen.groupBy("store").agg(
            F.count_distinct("seq").alias("items"), F.count_if(~F.col("accepted")).alias("rejected")
        )
        created = applied.filter("is_new_offer").select("store_product_id").distinct().withColumn("__new", F.lit(True))
        a = applied.join(created, "store_product_id", "left")
        offers = a.groupBy("store").agg(
            F.count_if(F.col("stale")).alias("stale"),
            F.count_if(~F.col("stale")).alias("applied"),
            F.count_distinct(F.when(F.col("__new").isNotNull(), F.col("store_product_id"))).alias("new_offers"),
            F.count_distinct(
                F.when(F.col("__new").isNull() & ~F.col("stale"), F.col("store_product_id"))
            ).alias("changed_offers"),
        )
        hist = changes.groupBy("store").agg(F.count(F.lit(1)).alias("history_rows"))
        out = per_store.join(offers, "store", "left").join(hist, "store", "left")
        return out.select(
            "store", "items", "rejected",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS[3:]],
        )

    def offers(self, spark: SparkSession) -> DataFrame:
        """The newest committed offers, with names."""
        catalog = read_catalog(spark, self.latest_version(spark))
        return off.named_offers(catalog).drop("store_product_id")

    def changes(self, spark: SparkSession) -> DataFrame:
        log = self._committed_log(spark, "changes")
        return log.drop("epoch") if log is not None else None


def start_quarantine_stream(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Rejected feed rows with their reason, appended to a Parquet table exactly once."""
    rejected = rejected_items(validated_feed(stream, dedup=False)).select(
        "seq", "store", "run_id", "reason", "name", F.col("price_text").alias("price")
    )
    writer = rejected.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()


def start_run_volume_stream(
    stream: DataFrame, result_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running per-store, per-run volumes; the state is per (store, run, offer identity).

    The stateful aggregate keeps one row per offer identity of each run; each
    trigger rolls the complete state up to one row per (store, run) and
    overwrites the result table.
    """
    validated = validated_feed(stream, dedup=False)
    identity = F.to_json(F.array(*[F.col(c) for c in OFFER_IDENTITY]))
    per_offer = validated.groupBy("store", "run_id", identity.alias("offer")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.when(F.col("accepted"), 0).otherwise(1)).alias("rejected"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )

    def rollup(batch: DataFrame, epoch: int) -> None:
        batch.groupBy("store", "run_id").agg(
            F.sum("items").alias("items"), F.count(F.lit(1)).alias("offers"), F.sum("rejected").alias("rejected"),
            F.min("first_observed").alias("first_observed"), F.max("last_observed").alias("last_observed"),
        ).write.mode("overwrite").parquet(result_path)

    writer = per_offer.writeStream.outputMode("complete").foreachBatch(rollup).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
