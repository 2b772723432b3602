"""Extraction of each feed dialect from small responses.

The response bodies below are made up for these tests, shaped like what each
shop's pages and APIs send.
"""

import datetime as dt
import json

from pricelake.functions.keys import numbered
from pricelake.schemas import CAPTURES, CATEGORY_CODES
from pricelake.sources.captures import embedded_state, screen_captures

T = dt.datetime(2027, 1, 4, 6, 0, 0)

COOP_LISTING = {"results": {"count": 49, "items": [
    {"id": "101", "name": "Färsk Mjölk", "availableOnline": True, "salesPriceData": {"b2cPrice": 15.9},
     "comparativePrice": 15.9, "comparativePriceUnit": {"text": "liter", "unit": "l"},
     "navCategories": [{"code": "6262", "name": "Mjölk", "superCategories": [{"name": "Mejeri"}]}],
     "nutrientLinks": [{"description": "Mättat fett", "unit": "g", "amount": ["2,1"]}]},
    {},
]}}
AXFOOD_LISTING = {"categoryName": "Ost", "subCategories": [{"url": "mejeri/ost/hardost"}],
                  "pagination": {"currentPage": 0, "numberOfPages": 2},
                  "results": [{"code": "7_ST", "name": "Grevé", "priceValue": 52.0, "price": "52,00 kr",
                               "comparePrice": "99,80 kr", "comparePriceUnit": "kg", "outOfStock": False},
                              {"code": "7_ST"}, {"name": "no code"}]}
AXFOOD_DETAIL = {"code": "7_ST", "priceValue": 49.9,
                 "breadcrumbs": [{"name": "Hem"}, {"name": "Mejeri"}, {"name": "Ost", "url": "/mejeri/ost"},
                                 {"name": "Grevé", "url": "/produkt/greve", "linkClass": "active"}],
                 "nutritionsFactList": [{"typeCode": "fett", "unitCode": "g", "value": "28"}],
                 "nutrientHeaders": [{"nutrientDetails": [{"nutrientTypeCode": "fett", "measurementUnitCode": "g",
                                                           "quantityContained": "28"}]}]}
ICA_STATE = {"data": {"products": {"catalogue": {"data": {
    "categories": [{"id": "c2", "name": "Grädde"}], "productGroups": [{"products": ["p1", "p2", "p3", {"id": "p4"}, 5]}],
    "nextPageToken": "t2"}}}}}
ICA_BATCH = {"products": [
    {"productId": "p1", "retailerProductId": "900", "name": "Crème Fraiche", "available": True,
     "price": {"amount": "21.50", "currency": "SEK"}, "unitPrice": {"amount": "107.50", "label": "liter"},
     "size": {"uom": "l", "value": "0.2"}},
    {"productId": "p2", "name": "no retailer id"}]}
MATHEM_LISTING = {"pageProps": {"dehydratedState": {"queries": [{"state": {"data": []}}, {"state": {"data": {"pages": [
    {"title": "Frukt", "hasMore": True, "nextCursor": "c2", "items": [
        {"type": "banner"},
        {"type": "product", "attributes": {"fullName": "Banan", "absoluteUrl": "/se/products/55-banan/",
                                           "grossPrice": "4.95", "currency": "SEK",
                                           "availability": {"code": "available"}}}]}]}}}]}}}
MATHEM_DETAIL = {"pageProps": {"dehydratedState": {"queries": [{"state": {"data": {"detailedInfo": {
    "quantity": "180 g", "local": [{"nutritionInfoTable": {"rows": [
        {"key": "Fett", "value": "0,5 g"}, {"key": "Fett", "value": "0,3 g"}, {"key": ""}]}}]}}}}]}}}


def capture(seq, store, kind, body, context, status=200, url=None):
    text = body if isinstance(body, str) or body is None else json.dumps(body, ensure_ascii=False)
    return (store, f"{store}-2027w01", seq, T + dt.timedelta(seconds=seq), kind,
            url or f"https://www.{store}-shop.example/x?{seq}", status, text, json.dumps(context))


def frame(spark, rows):
    return spark.createDataFrame(rows, CAPTURES)


def codes(spark):
    return spark.createDataFrame([("6262", "/mejeri-agg/mjolk")], CATEGORY_CODES)


def test_screening_reasons(spark):
    rows = [
        capture(1, "coop", "listing", {"results": {}}, {}), capture(2, "coop", "listing", "[]", {}),
        capture(3, "coop", "listing", "null", {}), capture(4, "coop", "listing", '{"trunc', {}),
        capture(5, "coop", "listing", None, {}), capture(6, "coop", "listing", "{}", {}, status=403),
        capture(7, "coop", "listing", "{}", {}, status=404), capture(8, "coop", "listing", "{}", {}, status=500),
        capture(9, "ica", "category", "<html>not json</html>", {}), capture(9, "ica", "category", "<html>not json</html>", {}),
    ]
    got = {r.capture_seq: r.skip_reason for r in screen_captures(frame(spark, rows)).collect()}
    assert got == {1: None, 2: "stale", 3: "stale", 4: "undecodable", 5: "undecodable", 6: "blocked", 7: "stale",
                   8: "other_status", 9: None}


def test_items_are_numbered_by_capture_and_position(spark):
    """Capture numbers may be of any size, such as times in nanoseconds."""
    rows = [(7 * 10**18 + i // 3, i % 3, i) for i in range(60)]
    df = spark.createDataFrame(rows[::-1], "capture bigint, position int, want bigint").repartition(7)
    got = numbered(df, "seq", ["capture", "position"], first=100).collect()
    assert len(got) == 60 and all(r.seq == r.want + 100 for r in got)
    assert numbered(df.limit(0), "seq", ["capture"]).columns == ["capture", "position", "want", "seq"]
