import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelake.operators.clean import clean_items, validate_items
from pricelake.operators.dimensions import new_availability_statuses
from tests.rows import feed_frame, feed_row


def cleaned(spark, **fields):
    return clean_items(feed_frame(spark, [feed_row(1, **fields)])).first()


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12.90", Decimal("12.90")), ("12,90", Decimal("12.90")), ("1 042,90", Decimal("1042.90")),
        ("1 234,5", Decimal("1234.50")), ("1.005", Decimal("1.01")), ("-1", Decimal("-1.00")),
        ("5", Decimal("5.00")), ("24,90 kr", None), ("1.234,50", None), ("nan", None), ("inf", None),
        ("", None), (None, None), ("prose", None), ("1e2", Decimal("100.00")),
    ],
)
def test_amounts(spark, text, expected):
    assert cleaned(spark, price=text).price == expected


def test_overflow_flags_large_amounts(spark):
    row = cleaned(spark, price="1e11")
    assert row.price is None and row.overflow is True
    assert cleaned(spark, unit_price="123456789").overflow is True
    assert cleaned(spark, price="99999999.99").overflow is False


@pytest.mark.parametrize(
    "text, expected",
    [("SEK", "SEK"), ("sek", "SEK"), (" kr ", "SEK"), ("KR", "SEK"), (":-", "SEK"), ("kr.", None),
     ("EUR", "EUR"), ("YEN", "YEN"), ("UNKNOWN", None), (None, None)],
)
def test_currency(spark, text, expected):
    assert cleaned(spark, currency=text).currency_code == expected


def test_currency_spellings_can_be_given(spark):
    rows = [feed_row(i, currency=text) for i, text in enumerate(["kr", "€", " crowns ", "nok"])]
    found = clean_items(feed_frame(spark, rows), currency_aliases={"€": "EUR", "CROWNS": "SEK"}).orderBy("seq").collect()
    assert [r.currency_code for r in found] == [None, "EUR", "SEK", "NOK"]


def test_new_availability_statuses(spark):
    """Each cleaned status of an accepted item once, unless the lookup has it; shops that send a sold-out flag mean the opposite."""
    rows = [
        feed_row(1, availability="true"), feed_row(2, availability="true", store="willys"), feed_row(3, availability='"few left"'),
        feed_row(4, availability='{"code": "", "description": "on order"}'), feed_row(5, availability='"few left"', store="ica"),
        feed_row(6, availability="null"), feed_row(7, availability=None), feed_row(8, availability='"refused"', name=""),
    ]
    known = spark.createDataFrame([(4, "available", None)], "availability_status_id bigint, name string, description string")
    accepted = validate_items(clean_items(feed_frame(spark, rows))).filter("accepted")
    added = new_availability_statuses(known, accepted).collect()
    assert sorted(r.name for r in added) == ["few left", "on order", "unavailable"]


@pytest.mark.parametrize(
    "store, text, expected",
    [
        ("coop", "true", "available"), ("coop", "false", "unavailable"),
        ("willys", "true", "unavailable"), ("hemkop", "false", "available"),
        ("coop", '{"code":"IN_STOCK"}', "IN_STOCK"), ("coop", '{"description":"ok"}', "ok"),
        ("coop", '{"code":"","descriptionShort":"few"}', "few"), ("coop", '"true"', "true"),
        ("coop", '"IN_STOCK"', "IN_STOCK"), ("coop", "null", None), ("coop", None, None),
        ("coop", '{"foo":1}', '{"foo":1}'),
    ],
)
def test_availability(spark, store, text, expected):
    assert cleaned(spark, store=store, availability=text).availability == expected


def test_units_default_to_each_other(spark):
    row = cleaned(spark, unit_quantity_name="", unit_quantity_abbrev="kg")
    assert (row.unit_name, row.unit_abbrev) == ("kg", "kg")
    row = cleaned(spark, unit_quantity_name="kilogram", unit_quantity_abbrev=None)
    assert (row.unit_name, row.unit_abbrev) == ("kilogram", "kilogram")
    row = cleaned(spark, unit_quantity_name="", unit_quantity_abbrev="")
    assert (row.unit_name, row.unit_abbrev) == (None, None)


def test_repeated_deliveries_count_once(spark):
    rows = [feed_row(1), feed_row(1), feed_row(2)]
    assert clean_items(feed_frame(spark, rows)).count() == 2


def test_validation_reasons_in_order(spark):
    rows = [
        feed_row(1, name=None), feed_row(2, name=""), feed_row(3, name=" "), feed_row(4, price="1e11"),
        feed_row(5, price="-1"), feed_row(6, unit_price="-0,5"), feed_row(7, unit_quantity="0"),
        feed_row(8, name="", price="-1"), feed_row(9, price=None, unit_price=None, unit_quantity=None),
    ]
    got = {r.seq: r.reason for r in validate_items(clean_items(feed_frame(spark, rows))).collect()}
    assert got == {
        1: "missing_name", 2: "missing_name", 3: None, 4: "overflow", 5: "negative_price",
        6: "negative_unit_price", 7: "bad_unit_quantity", 8: "missing_name", 9: None,
    }


def test_folding_covers_all_of_unicode(spark):
    from pricelake.functions.text import ascii_fold

    texts = ["ﬁsk", "Ａbc １", "𝐌jölk ½", "plain", "日本", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", ascii_fold(F.col("t")).alias("f"))
    expected = {t: t and "".join(c for c in unicodedata.normalize("NFKD", t) if ord(c) < 128) for t in texts}
    assert {r.t: r.f for r in df.collect()} == expected


def test_amount_with_line_break_is_no_number(spark):
    from pricelake.functions.amounts import parse_amount

    df = spark.createDataFrame([("12.5\n",), ("12.5",)], "t string").select(parse_amount(F.col("t"), 2).alias("v"))
    assert [r.v for r in df.collect()].count(None) == 1
