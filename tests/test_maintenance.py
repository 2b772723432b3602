"""Constraint audit and purges on a catalogue small enough to count by hand."""

from decimal import Decimal

import pytest

from pricelake.operators.maintenance import audit_catalog, purge_entities, purge_store
from pricelake.schemas import CATALOG_SCHEMAS
from tests.seed import NORR, NOW, seed_catalog


@pytest.fixture(scope="module")
def catalog(spark):
    return seed_catalog(spark)


def violations(catalog) -> dict:
    return {(r.table_name, r.rule): r.violations for r in audit_catalog(catalog).collect()}


def test_sound_catalogue_has_no_violations(catalog):
    assert violations(catalog) == {}


def test_each_broken_rule_is_counted_by_rows(spark, catalog):
    # Made-up rows: an offer that breaks several rules at once, and one that repeats its key.
    bad = (90, 99, 101, "x", None, "XXX", Decimal("-1"), None, Decimal("0"), 7, None, None, None, None, NOW, NOW, 1)
    again = (90, NORR, None, "y", None, None, None, None, None, None, None, None, None, None, NOW, NOW, 2)
    offers = spark.createDataFrame([bad, again], CATALOG_SCHEMAS["store_products"])
    categories = spark.createDataFrame(
        [(40, "Tea", 41), (50, "Rice", None), (51, "Rice", None)], CATALOG_SCHEMAS["categories"]
    )
    broken = catalog.with_tables(
        store_products=catalog.store_products.union(offers), categories=catalog.categories.union(categories)
    )
    assert violations(broken) == {
        ("store_products", "pk"): 2, ("store_products", "not_null"): 1, ("store_products", "check_price"): 1,
        ("store_products", "check_unit_quantity"): 1, ("store_products", "fk_supermarket_id"): 1,
        ("store_products", "fk_currency_code"): 1, ("store_products", "fk_unit_id"): 1,
        ("categories", "fk_parent_category_id"): 1, ("categories", "natural_key"): 2,
    }


def test_purged_store_takes_its_offers_and_history_along(catalog):
    result = purge_store(catalog, "norr")
    report = {r.table_name: (r.rows_before, r.rows_after) for r in result.report.collect()}
    assert report == {"supermarkets": (3, 2), "store_products": (13, 8), "product_availability_history": (3, 2)}
    assert result.catalog.store_products.filter(f"supermarket_id = {NORR}").isEmpty()


def test_purged_status_is_set_to_null_where_it_was_used(catalog):
    result = purge_entities(catalog, "availability_statuses", [2, 77])
    assert {tuple(r) for r in result.report.collect()} == {("2", "removed", 2), ("77", "absent", 0)}
    left = {r.store_product_id for r in result.catalog.store_products.filter("availability_status_id is null").collect()}
    assert left == {10, 11}


def test_parent_category_is_refused_and_nothing_goes(catalog):
    result = purge_entities(catalog, "categories", [10, 31])
    assert {r.key_value: r.outcome for r in result.report.collect()} == {"10": "refused", "31": "refused"}
    assert result.catalog.categories.count() == 7
