"""A made-up catalogue small enough to work out every answer by hand: three stores, six products, thirteen offers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pricelake.catalog import Catalog
from pricelake.schemas import CATALOG_SCHEMAS

NOW = dt.datetime(2027, 3, 10, 8, 30, 0)
NORR, OST, SYD = 1, 2, 3

TABLES = {
    "supermarkets": [(NORR, "norr", NOW, NOW), (OST, "ost", NOW, NOW), (SYD, "syd", NOW, NOW)],
    "categories": [
        (10, "Bakery", None), (11, "Bread", 10), (12, "Buns", 10), (20, "Frozen", None), (21, "Berries", 20),
        (22, "Fish", 20), (31, "Pasta", None),
    ],
    "units": [(1, "gram", "g"), (2, "piece", "pc")],
    "quantity_types": [(1, "bag"), (2, "single")],
    "availability_statuses": [(1, "in store", None), (2, "sold out", None)],
    "currencies": [("SEK", "krona")],
}
# id, name, category, unit, quantity type, status, nutrition
PRODUCTS = [
    (101, "Rye Loaf", 11, 2, 2, 1, '{"energy": "210 kcal"}'),
    (102, "Seed Loaf", 11, None, None, 1, None),
    (103, "Cinnamon Bun", 12, None, None, 1, None),
    (104, "Lingonberries", 21, 1, 1, 1, '{"sugar": "6 g"}'),
    (105, "Cod Fillet", 22, None, None, 2, None),
    (106, "Spaghetti", 31, None, None, 1, None),
]
# offer id, store, product, price now, price ten days ago if it changed since
OFFERS = [
    (1, NORR, 101, "31.00", "34.00"), (2, OST, 101, "33.25", "30.00"), (3, SYD, 101, "28.40", None),
    (4, SYD, 102, "36.10", None), (5, NORR, 103, "12.00", None), (6, OST, 103, "9.75", None),
    (7, NORR, 104, "44.50", None), (8, OST, 104, "46.90", None), (9, SYD, 104, "41.00", "43.00"),
    (10, NORR, 105, "125.50", None), (11, OST, 105, "119.00", None),
    (12, NORR, 106, "18.20", None), (13, SYD, 106, "17.60", None),
]


def seed_catalog(spark) -> Catalog:
    products = {p[0]: p for p in PRODUCTS}
    earlier = NOW - dt.timedelta(days=10)
    offers = []
    for offer, store, product, price, _ in OFFERS:
        _, _, _, unit, quantity, status, nutrition = products[product]
        offers.append((
            offer, store, product, f"sku-{offer}", f"https://shop.example/{offer}", "SEK", Decimal(price), None, None, unit,
            quantity, status, nutrition, None, earlier, NOW, offer,
        ))
    rows = {
        **TABLES,
        "products": [(p[0], p[1], p[2], None, None, NOW, NOW) for p in PRODUCTS],
        "store_products": offers,
        "product_availability_history": [
            (o[0], o[0], 1, Decimal(o[4]), None, earlier, earlier.date()) for o in OFFERS if o[4]
        ],
    }
    return Catalog(**{name: spark.createDataFrame(data, CATALOG_SCHEMAS[name]) for name, data in rows.items()})
