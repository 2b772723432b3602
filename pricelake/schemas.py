"""Spark schemas of the catalogue tables, the item feed and landed captures."""

from pyspark.sql import types as T

S, L, TS, I = T.StringType(), T.LongType(), T.TimestampType(), T.IntegerType()
PRICE = T.DecimalType(12, 2)
AMOUNT4 = T.DecimalType(12, 4)


def _schema(*fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


SUPERMARKETS = _schema(("supermarket_id", L), ("name", S), ("created_at", TS), ("updated_at", TS))
CATEGORIES = _schema(("category_id", L), ("name", S), ("parent_category_id", L))
PRODUCTS = _schema(
    ("product_id", L), ("name", S), ("category_id", L), ("description", S), ("sku", S),
    ("created_at", TS), ("updated_at", TS),
)
QUANTITY_TYPES = _schema(("quantity_type_id", L), ("name", S))
UNITS = _schema(("unit_id", L), ("name", S), ("abbreviation", S))
AVAILABILITY_STATUSES = _schema(("availability_status_id", L), ("name", S), ("description", S))
CURRENCIES = _schema(("currency_code", S), ("name", S))
STORE_PRODUCTS = _schema(
    ("store_product_id", L), ("supermarket_id", L), ("product_id", L), ("external_store_sku", S),
    ("url", S), ("currency_code", S), ("price", PRICE), ("unit_price", AMOUNT4),
    ("unit_quantity", AMOUNT4), ("unit_id", L), ("quantity_type_id", L),
    ("availability_status_id", L), ("nutrition_raw", S), ("notes", S),
    ("first_seen_at", TS), ("last_seen_at", TS), ("last_seq", L),
)
HISTORY = _schema(
    ("history_id", L), ("store_product_id", L), ("availability_status_id", L), ("price", PRICE),
    ("unit_price", AMOUNT4), ("recorded_at", TS), ("recorded_date", T.DateType()),
)
CATEGORY_CODES = _schema(("code", S), ("slug", S))

CATALOG_SCHEMAS = {
    "supermarkets": SUPERMARKETS,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "quantity_types": QUANTITY_TYPES,
    "units": UNITS,
    "availability_statuses": AVAILABILITY_STATUSES,
    "currencies": CURRENCIES,
    "store_products": STORE_PRODUCTS,
    "product_availability_history": HISTORY,
}

ITEM_TEXT_FIELDS = (
    "category", "subcategory", "subcategory_slug", "name", "url", "price", "unit_price",
    "unit_quantity", "unit_quantity_name", "unit_quantity_abbrev", "currency", "quantity_type",
    "nutrition", "availability", "product_id", "ean", "promotions",
)
FEED_ITEMS = _schema(
    ("store", S), ("run_id", S), ("observed_at", TS), ("seq", L),
    *[(name, S) for name in ITEM_TEXT_FIELDS],
)
CAPTURES = _schema(
    ("store", S), ("run_id", S), ("capture_seq", L), ("fetched_at", TS), ("kind", S), ("url", S),
    ("status", I), ("body", S), ("context", S),
)
