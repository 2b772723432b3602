"""JSON text helpers over ``from_json`` and variant values.

``from_json`` with a string-typed field returns the field's raw JSON text
for objects, arrays, numbers and booleans (keys in original order, numbers as
written) and the unquoted value for strings. Variant values tell the kinds
apart, so both are combined where the JSON text of a scalar is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Variant of JSON text; NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def json_kind(text: Column) -> Column:
    """First significant character of valid JSON text: one of ``{ [ " t f n`` or a digit/sign."""
    return F.regexp_extract(text, r"^\s*(\S)", 1)


def scalar_text(raw: Column, variant_value: Column) -> Column:
    """JSON text of a value: strings quoted and escaped, everything else as written."""
    as_json = F.to_json(variant_value)
    return F.when(F.startswith(as_json, F.lit('"')), as_json).otherwise(raw)


def nonempty(col: Column) -> Column:
    return F.nullif(col, F.lit(""))
