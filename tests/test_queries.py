import datetime as dt
from decimal import Decimal

import pytest

from pricelake.operators.maintenance import category_ancestry
from pricelake.plans import queries as q
from tests.seed import NOW, seed_catalog


@pytest.fixture(scope="module")
def catalog(spark):
    return seed_catalog(spark)


def pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_search_cheapest_first_with_categories(catalog):
    rows = q.search_products(catalog, "loaf").collect()
    assert [(r.store_name, r.price) for r in rows] == [
        ("syd", Decimal("28.40")), ("norr", Decimal("31.00")), ("ost", Decimal("33.25")), ("syd", Decimal("36.10"))
    ]
    assert {(r.category, r.parent_category) for r in rows} == {("Bread", "Bakery")}


def test_search_store_is_case_insensitive(catalog):
    assert pairs(q.search_products(catalog, "LINGON", "NORR"), "store_name", "price") == [("norr", Decimal("44.50"))]


def test_search_wildcards_and_empty_keyword(catalog):
    assert len(q.search_products(catalog, "", limit=100).collect()) == 13
    assert pairs(q.search_products(catalog, "sp_gh%ti", "syd"), "store_name") == [("syd",)]
    assert q.search_products(catalog, "no such thing").count() == 0


def test_compare_prices(catalog):
    assert pairs(q.compare_prices(catalog, "lingon"), "store_name", "price", "unit_abbrev") == [
        ("syd", Decimal("41.00"), "g"), ("norr", Decimal("44.50"), "g"), ("ost", Decimal("46.90"), "g")
    ]


def test_cheapest_two(catalog):
    assert pairs(q.get_cheapest(catalog, "", 2), "product_name", "store_name", "price") == [
        ("Cinnamon Bun", "ost", Decimal("9.75")), ("Cinnamon Bun", "norr", Decimal("12.00"))
    ]


def test_categories_by_size_then_name(catalog):
    assert pairs(q.get_categories(catalog), "category", "product_count") == [
        ("Bread", 2), ("Berries", 1), ("Buns", 1), ("Fish", 1), ("Pasta", 1)
    ]
    assert pairs(q.get_categories_by_store(catalog, "syd"), "category", "product_count") == [
        ("Bread", 2), ("Berries", 1), ("Pasta", 1)
    ]
    assert q.get_categories_by_store(catalog, "west").count() == 0


def test_products_in_category_leaves_out_child_categories(catalog):
    assert pairs(q.get_products_in_category(catalog, "fish"), "product_name", "price") == [
        ("Cod Fillet", Decimal("119.00")), ("Cod Fillet", Decimal("125.50"))
    ]
    assert q.get_products_in_category(catalog, "frozen").count() == 0


def test_product_details(catalog):
    assert pairs(q.get_product_details(catalog, "lingon"), "store_name", "unit_name", "quantity_type", "availability") == [
        (store, "gram", "bag", "in store") for store in ("norr", "ost", "syd")
    ]


def test_nutrition_only_where_known(catalog):
    assert q.get_nutrition(catalog, "loaf").count() == 3
    assert q.get_nutrition(catalog, "spaghetti").count() == 0


def test_list_supermarkets(catalog):
    assert pairs(q.list_supermarkets(catalog), "store_name", "product_count") == [("norr", 5), ("ost", 4), ("syd", 4)]


def test_price_history_window(catalog):
    now = NOW.replace(tzinfo=dt.timezone.utc)
    rows = q.get_price_history(catalog, "loaf", as_of=now).collect()
    assert sorted((r.store_name, r.price, r.current_price) for r in rows) == [
        ("norr", Decimal("34.00"), Decimal("31.00")), ("ost", Decimal("30.00"), Decimal("33.25"))
    ]
    assert q.get_price_history(catalog, "loaf", days=9, as_of=now).count() == 0


def test_execute_query_parameters(catalog):
    assert q.execute_query(catalog, "SELECT :val AS value", {"val": 42}).first().value == 42
    assert q.execute_query(catalog, "SELECT ? AS value", [7]).first().value == 7
    with pytest.raises(TypeError):
        q.execute_query(catalog, "SELECT 1", "42")


def test_category_chains_of_any_depth(spark, catalog):
    rows = [(i, f"c{i}", i - 1 if i else None) for i in range(103)] + [(500, "a", 501), (501, "b", 500), (600, "lost", 999)]
    cats = spark.createDataFrame(rows, "category_id bigint, name string, parent_category_id bigint")
    found = {r.category_id: r for r in category_ancestry(catalog.with_tables(categories=cats)).collect()}
    assert len(found) == len(rows)
    deepest = found[102]
    assert (deepest.root_id, deepest.depth, deepest.end_reason) == (0, 102, "root")
    assert deepest.path == " > ".join(f"c{i}" for i in range(103))
    assert (found[500].end_reason, found[600].end_reason) == ("cycle", "dangling")
