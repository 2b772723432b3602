import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pricelake.operators.clean import accepted_items, clean_items, validate_items
from pricelake.plans.ingest import plan_load
from pricelake.schemas import CATALOG_SCHEMAS
from pricelake.sources.tables import captures, category_codes, feed_items, load_catalog
from tests.conftest import data_root
from tests.model import model_load
from tests.rows import T0, feed_row

SEQUENCE = [
    ("5.00", "true"), ("5.004", "true"), ("6.50", "true"), ("5.00", "true"), (None, "true"), (None, "false"),
    ("5.00", "false"), ("-1", "true"),
]


def sequence_rows():
    return [
        feed_row(i + 1, price=p, availability=a, observed_at=T0 + dt.timedelta(hours=i))
        for i, (p, a) in enumerate(SEQUENCE)
    ]


@pytest.mark.parametrize("folder, hot_share", [("sf0.001", 0.01), ("odd", 0.01), ("odd", 0.0005)])
def test_load_equals_row_by_row_model(spark, folder, hot_share):
    path = os.path.join(data_root(), folder)
    catalog = load_catalog(spark, path)
    feed = feed_items(spark, path)
    items = validate_items(clean_items(feed)).filter("accepted").collect()
    rows = {name: catalog.table(name).collect() for name in
            ("supermarkets", "categories", "products", "availability_statuses", "store_products")}
    final, history = model_load(rows, items)
    result = plan_load(catalog, feed, hot_share=hot_share)
    got_history = {
        r.seq: (r.price, r.unit_price, r.availability, r.recorded_at) for r in result.changes.collect()
    }
    assert got_history == history
    offers = {r.store_product_id: (r.price, r.last_seq) for r in result.catalog.store_products.collect()}
    for key, expected in final.items():
        if isinstance(key, int):
            assert offers[key] == expected
    assert len(offers) == len(rows["store_products"]) + sum(1 for k in final if not isinstance(k, int))
