"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the feed (``feed_items``), the landed responses
(``captures``, ``category_codes``) and a catalogue version (the nine tables).
Jobs that write (new catalogue versions, quarantine tables, history appends)
write into a fresh folder under the shared checkpoint folder of the session
and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import clean as cl
from pricelake.operators import dimensions as dims
from pricelake.operators import linking as ln
from pricelake.operators import maintenance as mt
from pricelake.operators import offers as off
from pricelake.operators.feeds import audit as faudit
from pricelake.operators.feeds import axfood as fax
from pricelake.operators.feeds import coop as fcoop
from pricelake.operators.feeds import ica as fica
from pricelake.operators.feeds import mathem as fmat
from pricelake.plans import analytics as an
from pricelake.plans import extract as ex
from pricelake.plans import ingest as ing
from pricelake.plans import price_levels as lv
from pricelake.plans import queries as q
from pricelake.plans import reports as rp
from pricelake.plans import shopping as sh
from pricelake.schemas import FEED_ITEMS
from pricelake.session import run_folder
from pricelake.sources import captures as cap
from pricelake.sources import tables as tb
from pricelake.sources.catalog_io import catalog_roundtrip as _roundtrip
from pricelake.sources.catalog_io import read_catalog, write_by_date, write_catalog, write_table
from pricelake.streaming import feed as fst

# The instant the catalogue-snapshot questions are asked at: the end of its last week.
SNAPSHOT_AS_OF = dt.datetime(2026, 6, 29, tzinfo=dt.timezone.utc)


def _catalog(spark, folder):
    return tb.load_catalog(spark, folder)


def _feed(spark, folder):
    return tb.feed_items(spark, folder)


# ---------------------------------------------------------------- cleaning


def clean_items(spark: SparkSession, folder: str) -> DataFrame:
    return cl.clean_items(_feed(spark, folder)).select(*cl.CLEAN_COLUMNS)


def validate_items(spark: SparkSession, folder: str) -> DataFrame:
    """Validation verdict per observation; rejected rows are written to a quarantine table."""
    validated = ing.validated_feed(_feed(spark, folder))
    out = run_folder(spark, "validate")
    cl.rejected_items(validated).select("seq", "store", "run_id", "observed_at", "reason", "name", "price").write.parquet(
        f"{out}/rejected_items.parquet"
    )
    return validated.select("seq", "store", "accepted", "reason")


def run_volume(spark: SparkSession, folder: str) -> DataFrame:
    return rp.run_volume(_feed(spark, folder))


def rejected_items_report(spark: SparkSession, folder: str) -> DataFrame:
    return rp.rejected_items_report(_feed(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return rp.duplicate_deliveries(_feed(spark, folder))


# ---------------------------------------------------------------- dimensions


def _accepted(spark, folder):
    """Accepted items with repeats, which change neither distinct names nor earliest times."""
    return cl.accepted_items(ing.validated_feed(_feed(spark, folder), dedup=False))


def load_supermarkets(spark: SparkSession, folder: str) -> DataFrame:
    existing = _catalog(spark, folder).supermarkets
    added = dims.new_supermarkets(existing, _accepted(spark, folder))
    return existing.select("name", "created_at", "updated_at", F.lit(False).alias("is_new")).unionByName(
        added.select("name", "created_at", "updated_at", F.lit(True).alias("is_new"))
    )


def load_categories(spark: SparkSession, folder: str) -> DataFrame:
    _, added = dims.resolve_categories(_catalog(spark, folder).categories, _accepted(spark, folder))
    return added.select("name", "parent_name")


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    validated = ing.validated_feed(_feed(spark, folder)).checkpoint()
    resolution = off.resolve_keys(_catalog(spark, folder), cl.accepted_items(validated), checkpoint=True)
    new = resolution.keys.filter("is_new_product")
    return new.groupBy("product_id").agg(
        F.first("name").alias("name"), F.first("category_name").alias("category"),
        F.first("parent_name").alias("parent_category"), F.min("first_observed").alias("created_at"),
    ).drop("product_id")


def load_quantity_types(spark: SparkSession, folder: str) -> DataFrame:
    return dims.new_quantity_types(_catalog(spark, folder).quantity_types, _accepted(spark, folder)).select("name")


def load_availability_statuses(spark: SparkSession, folder: str) -> DataFrame:
    added = dims.new_availability_statuses(_catalog(spark, folder).availability_statuses, _accepted(spark, folder))
    return added.select("name")


def load_units(spark: SparkSession, folder: str) -> DataFrame:
    return dims.new_units(_catalog(spark, folder).units, _accepted(spark, folder)).select("abbreviation", "name")


def load_currencies(spark: SparkSession, folder: str) -> DataFrame:
    return dims.new_currencies(_catalog(spark, folder).currencies, _accepted(spark, folder))


# ---------------------------------------------------------------- offers and history


def resolve_offer_keys(spark: SparkSession, folder: str) -> DataFrame:
    return rp.resolve_offer_keys(_catalog(spark, folder), _feed(spark, folder)).select(
        "seq", "store", "is_new_product", "is_new_offer", "stale"
    )


def late_items(spark: SparkSession, folder: str) -> DataFrame:
    return rp.late_items(_catalog(spark, folder), _feed(spark, folder))


def upsert_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed to the offers; the new offer table is written as a new version."""
    loaded = ing.load_offers(_catalog(spark, folder), _feed(spark, folder))
    out = run_folder(spark, "offers")
    write_table(loaded.store_products, out, "store_products")
    written = loaded.with_tables(store_products=tb.read_table(spark, out, "store_products"))
    return off.named_offers(written).drop("store_product_id")


CHANGE_COLUMNS = (
    "seq", "store", "product_name", "external_store_sku", "price", "unit_price", "availability", "recorded_at",
    "recorded_date",
)


def capture_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows of the feed; the history rows are appended partitioned by ``recorded_date``."""
    result = ing.plan_load(_catalog(spark, folder), _feed(spark, folder))
    out = run_folder(spark, "changes")
    changes = result.changes
    write_by_date(changes, f"{out}/changes.parquet")
    write_by_date(off.history_rows(changes, result.catalog), f"{out}/product_availability_history.parquet")
    return spark.read.parquet(f"{out}/changes.parquet").select(*CHANGE_COLUMNS)


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The whole feed loaded into the catalogue as one batch; per-store counts."""
    out = run_folder(spark, "ingest")
    return ing.ingest_batch(_catalog(spark, folder), _feed(spark, folder), out).select(*ing.COUNT_COLUMNS)


# ---------------------------------------------------------------- catalogue storage and maintenance


def catalog_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return _roundtrip(_catalog(spark, folder), run_folder(spark, "roundtrip"))


def audit_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return mt.audit_catalog(_catalog(spark, folder))


def purge_store(spark: SparkSession, folder: str, store_name: str = "hemkop") -> DataFrame:
    """Remove one store with its offers and history; the result is written as a new version."""
    result = mt.purge_store(_catalog(spark, folder), store_name)
    out = run_folder(spark, "purge-store")
    write_catalog(result.catalog, out)
    return result.report


def purge_entities(
    spark: SparkSession, folder: str, table: str = "availability_statuses", keys=(5, 6, 999)
) -> DataFrame:
    """Bulk removal by key under set-NULL and restrict rules; written as a new version."""
    result = mt.purge_entities(_catalog(spark, folder), table, list(keys))
    out = run_folder(spark, "purge")
    report = result.report.checkpoint()
    write_catalog(result.catalog, out)
    return report


def category_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    return mt.category_ancestry(_catalog(spark, folder))


def nutrition_facts(spark: SparkSession, folder: str) -> DataFrame:
    return mt.nutrition_facts(_catalog(spark, folder))


# ---------------------------------------------------------------- catalogue queries


def search_products(spark: SparkSession, folder: str, keyword: str = "mjölk", store_name=None, limit=20):
    return q.search_products(_catalog(spark, folder), keyword, store_name, limit)


def compare_prices(spark: SparkSession, folder: str, keyword: str = "yoghurt"):
    return q.compare_prices(_catalog(spark, folder), keyword)


def get_categories(spark: SparkSession, folder: str):
    return q.get_categories(_catalog(spark, folder))


def get_categories_by_store(spark: SparkSession, folder: str, store_name: str = "Willys"):
    return q.get_categories_by_store(_catalog(spark, folder), store_name)


def get_products_in_category(spark: SparkSession, folder: str, category_name: str = "frukt", store_name=None, limit=50):
    return q.get_products_in_category(_catalog(spark, folder), category_name, store_name, limit)


def get_product_details(spark: SparkSession, folder: str, product_name: str = "mjölk", store_name=None):
    return q.get_product_details(_catalog(spark, folder), product_name, store_name)


def get_nutrition(spark: SparkSession, folder: str, product_name: str = "ost", store_name=None):
    return q.get_nutrition(_catalog(spark, folder), product_name, store_name)


def list_supermarkets(spark: SparkSession, folder: str):
    return q.list_supermarkets(_catalog(spark, folder))


def get_cheapest(spark: SparkSession, folder: str, keyword: str = "ost", limit: int = 10):
    return q.get_cheapest(_catalog(spark, folder), keyword, limit)


def get_price_history(
    spark: SparkSession, folder: str, product_name: str = "mjölk", store_name=None, days: int = 30,
    as_of: dt.datetime = SNAPSHOT_AS_OF,
):
    return q.get_price_history(_catalog(spark, folder), product_name, store_name, days, as_of)


OFFERS_PER_STORE_SQL = """
SELECT s.name AS store_name, count(*) AS offers, min(sp.price) AS min_price
FROM store_products sp JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
WHERE sp.price >= :min_price
GROUP BY s.name
"""


def execute_query(spark: SparkSession, folder: str, sql: str = OFFERS_PER_STORE_SQL, params=None):
    return q.execute_query(_catalog(spark, folder), sql, {"min_price": 0} if params is None else params)


# ---------------------------------------------------------------- analytics


def cross_store_price_matrix(spark: SparkSession, folder: str):
    return an.cross_store_price_matrix(_catalog(spark, folder))


def price_drops(spark: SparkSession, folder: str, min_drop: float = 0.10):
    return an.price_drops(_catalog(spark, folder), min_drop)


def price_quantiles_by_category(spark: SparkSession, folder: str):
    return an.price_quantiles_by_category(_catalog(spark, folder))


def cheapest_offer_per_product(spark: SparkSession, folder: str):
    return an.cheapest_offer_per_product(_catalog(spark, folder))


def price_spread_per_product(spark: SparkSession, folder: str):
    return an.price_spread_per_product(_catalog(spark, folder))


def store_overlap(spark: SparkSession, folder: str):
    return an.store_overlap(_catalog(spark, folder))


def price_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)):
    return an.price_as_of(_catalog(spark, folder), as_of)


def price_intervals(spark: SparkSession, folder: str):
    return an.price_intervals(_catalog(spark, folder))


def price_changes_per_store_week(spark: SparkSession, folder: str):
    return an.price_changes_per_store_week(_catalog(spark, folder))


def offer_status_counts(spark: SparkSession, folder: str):
    return an.offer_status_counts(_catalog(spark, folder))


def unit_price_leaders(spark: SparkSession, folder: str):
    return an.unit_price_leaders(_catalog(spark, folder))


def category_counts_all_stores(spark: SparkSession, folder: str):
    return an.category_counts_all_stores(_catalog(spark, folder))


def product_match_candidates(spark: SparkSession, folder: str):
    """Spelling variants among the products of the catalogue after loading the feed (nothing is written).

    Only key resolution is needed: its added products extend the catalogue's,
    and its resolved keys add the (product, store) pairs of new offers.
    """
    catalog = _catalog(spark, folder)
    validated = ing.validated_feed(_feed(spark, folder)).checkpoint()
    resolution = off.resolve_keys(catalog, cl.accepted_items(validated), checkpoint=True).materialised(dimensions=False)
    offered = catalog.store_products.select("product_id", "supermarket_id").unionByName(
        resolution.keys.select("product_id", "supermarket_id")
    )
    return an.product_match_candidates(resolution.dimensions(catalog), offered)


def stale_offers(spark: SparkSession, folder: str, days: int = 7):
    return an.stale_offers(_catalog(spark, folder), days)


# ---------------------------------------------------------------- landed responses


def _captures(spark, folder):
    return tb.captures(spark, folder)


def _codes(spark, folder):
    return tb.category_codes(spark, folder)


def screen_captures(spark: SparkSession, folder: str) -> DataFrame:
    return cap.screen_captures(_captures(spark, folder)).select(
        "capture_seq", "store", "kind", "status", "skip_reason", "usable"
    )


def dedup_captures(spark: SparkSession, folder: str) -> DataFrame:
    return cap.dedup_captures(_captures(spark, folder)).select(*cap.CAPTURE_COLUMNS)


def embedded_state(spark: SparkSession, folder: str) -> DataFrame:
    return cap.embedded_state(_captures(spark, folder))


def coop_items(spark: SparkSession, folder: str) -> DataFrame:
    return fcoop.coop_items(_captures(spark, folder), _codes(spark, folder)).select(*fcoop.ITEM_COLUMNS)


def coop_nutrition(spark: SparkSession, folder: str) -> DataFrame:
    return fcoop.coop_nutrition(_captures(spark, folder), _codes(spark, folder))


def axfood_listings(spark: SparkSession, folder: str) -> DataFrame:
    return fax.axfood_listings(_captures(spark, folder)).select(*fax.LISTING_COLUMNS)


def axfood_items(spark: SparkSession, folder: str) -> DataFrame:
    return fax.axfood_items(_captures(spark, folder)).select(*fax.ITEM_COLUMNS)


def axfood_nutrition(spark: SparkSession, folder: str) -> DataFrame:
    return fax.axfood_nutrition(_captures(spark, folder))


def ica_items(spark: SparkSession, folder: str) -> DataFrame:
    return fica.ica_items(_captures(spark, folder)).select(*fica.ITEM_COLUMNS)


def ica_pending_products(spark: SparkSession, folder: str) -> DataFrame:
    return fica.ica_pending_products(_captures(spark, folder))


def mathem_listings(spark: SparkSession, folder: str) -> DataFrame:
    return fmat.mathem_listings(_captures(spark, folder)).select(*fmat.LISTING_COLUMNS)


def mathem_items(spark: SparkSession, folder: str) -> DataFrame:
    return fmat.mathem_items(_captures(spark, folder)).select(*fmat.ITEM_COLUMNS)


def mathem_nutrition(spark: SparkSession, folder: str) -> DataFrame:
    return fmat.mathem_nutrition(_captures(spark, folder))


def category_links(spark: SparkSession, folder: str) -> DataFrame:
    return fmat.category_links(_captures(spark, folder))


def mathem_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    return fmat.mathem_subcategories(_captures(spark, folder))


def category_tree(spark: SparkSession, folder: str) -> DataFrame:
    return faudit.category_tree(_captures(spark, folder))


def missing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return faudit.missing_pages(_captures(spark, folder))


def extract_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of one run of landed responses; written partitioned by store and run, and read back."""
    out = run_folder(spark, "extract")
    cap.screen_captures(_captures(spark, folder)).select("capture_seq", "store", "kind", "skip_reason").write.parquet(
        f"{out}/screened_captures.parquet"
    )
    path = ex.write_extracted(ex.extract_items(_captures(spark, folder), _codes(spark, folder)), out)
    return spark.read.schema(FEED_ITEMS).parquet(path).select(*[f.name for f in FEED_ITEMS.fields])


def refresh_from_captures(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "refresh")
    return ex.refresh_from_captures(
        _catalog(spark, folder), _captures(spark, folder), _codes(spark, folder), out
    ).select(*ing.COUNT_COLUMNS)


# ---------------------------------------------------------------- streams over landed feed files

FEED_FILES = "feed_items*.parquet"


def _landed_feed(spark, folder, dedup=True):
    """Feed rows as they land in ``folder``; each match of ``FEED_FILES`` is one Parquet file or a folder of them."""
    return fst.feed_stream(spark, f"{folder.rstrip('/')}/{FEED_FILES}", dedup=dedup)


def _stream_folders(spark, purpose):
    root = run_folder(spark, purpose)
    return root, f"{root}/checkpoint"


def _run_catalog_stream(spark: SparkSession, folder: str, purpose: str) -> tuple[fst.CatalogStream, str]:
    root, checkpoint = _stream_folders(spark, purpose)
    stream = fst.CatalogStream(initial_catalog=folder, output_root=f"{root}/out")
    query = stream.start(_landed_feed(spark, folder, dedup=False), checkpoint)
    query.awaitTermination()
    return stream, root


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files loaded incrementally; per-store counts over all committed micro-batches."""
    stream, _ = _run_catalog_stream(spark, folder, "ingest-stream")
    return stream.counts(spark)


def stream_offer_state(spark: SparkSession, folder: str) -> DataFrame:
    stream, _ = _run_catalog_stream(spark, folder, "offer-stream")
    return stream.offers(spark)


def stream_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    stream, _ = _run_catalog_stream(spark, folder, "change-stream")
    return stream.changes(spark).select(*CHANGE_COLUMNS)


def stream_rejected_items(spark: SparkSession, folder: str) -> DataFrame:
    root, checkpoint = _stream_folders(spark, "quarantine-stream")
    sink = f"{root}/rejected_items"
    fst.start_quarantine_stream(_landed_feed(spark, folder), sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def stream_run_volume(spark: SparkSession, folder: str) -> DataFrame:
    root, checkpoint = _stream_folders(spark, "volume-stream")
    result = f"{root}/run_volume"
    fst.start_run_volume_stream(_landed_feed(spark, folder), result, checkpoint).awaitTermination()
    return spark.read.parquet(result)


# ---------------------------------------------------------------- products under several names


def link_products(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of products that share a barcode or a shop's SKU, over any number of steps."""
    return ln.link_products(_feed(spark, folder))


def merge_split_products(spark: SparkSession, folder: str) -> DataFrame:
    """Merges spelling variants in the catalogue after loading the feed.

    Writes the merged catalogue as a new version, with ``merged_products`` (removed and kept ids) beside it.
    """
    out = run_folder(spark, "merge-products")
    ing.ingest_batch(_catalog(spark, folder), _feed(spark, folder), f"{out}/loaded")
    before = read_catalog(spark, f"{out}/loaded/catalog")
    result = ln.merge_split_products(before)
    write_catalog(result.catalog, f"{out}/catalog")
    result.merged.write.parquet(f"{out}/merged_products.parquet")
    return ln.merge_report(before, read_catalog(spark, f"{out}/catalog"), spark.read.parquet(f"{out}/merged_products.parquet"))


# ---------------------------------------------------------------- price levels, shopping and feed health

SHOPPING_LIST = {"mjölk": 3, "yoghurt": 2, "ägg": 1, "ost": 1, "grönsaker": 2, "frukt": 2}


def price_index_per_store_week(spark: SparkSession, folder: str) -> DataFrame:
    return lv.price_index_per_store_week(_catalog(spark, folder))


def price_quantiles_by_store_week(spark: SparkSession, folder: str) -> DataFrame:
    return lv.price_quantiles_by_store_week(_catalog(spark, folder))


def shopping_list_costs(spark: SparkSession, folder: str, wanted=None) -> DataFrame:
    return sh.shopping_list_costs(_catalog(spark, folder), SHOPPING_LIST if wanted is None else wanted)


def nutrient_for_money(spark: SparkSession, folder: str, nutrient: str = "protein") -> DataFrame:
    return sh.nutrient_for_money(_catalog(spark, folder), nutrient)


def feed_field_health(spark: SparkSession, folder: str, min_ratio: float = 0.5) -> DataFrame:
    return rp.feed_field_health(_feed(spark, folder), min_ratio)
