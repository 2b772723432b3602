"""Each query with reference SQL returns what DuckDB returns for that SQL on the same tables."""

import os

import pytest

from pricelake import jobs
from pricelake.plans import reference_sql as ref
from tests.compare import duckdb_rows, key, norm_rows
from tests.conftest import data_root

ORDERED = {
    "search_products", "compare_prices", "get_cheapest", "get_categories", "get_categories_by_store",
    "get_products_in_category", "get_product_details", "get_nutrition", "list_supermarkets", "get_price_history",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ref.names())
def test_query_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    got = norm_rows(getattr(jobs, name)(spark, data_dir).collect())
    want = norm_rows(duckdb_rows(data_dir, ref.reference_sql(name)))
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=key) == sorted(want, key=key)
    assert len(got) == len(want)
