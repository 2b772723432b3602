"""Amount text to decimals.

Shops send amounts as text such as ``12,90`` or ``1 042,90``. ASCII spaces
are removed and commas become points; what is left must be a plain decimal
number with an optional sign and exponent. Text is cast straight to decimal,
never through a double, so ``1.005`` rounds half away from zero to 1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
PRECISION = 12


def amount_text(text: Column) -> Column:
    return F.translate(text, ", ", ".")


def read_amount(text: Column, scale: int) -> Column:
    """Decimal(38, scale) of an amount text, NULL when unparseable; one too large even for that counts as the least that is not stored."""
    s = amount_text(text)
    return F.when(s.rlike(NUMBER_PATTERN), F.coalesce(s.try_cast(f"decimal(38,{scale})"), F.lit(10 ** (PRECISION - scale))))


def stored_amount(amount: Column, scale: int) -> Column:
    """A read amount as Decimal(12, scale); NULL when too large."""
    return amount.try_cast(f"decimal({PRECISION},{scale})")


def too_large(amount: Column, scale: int) -> Column:
    """True for a read amount that needs more than 12 digits at this scale."""
    return amount.isNotNull() & stored_amount(amount, scale).isNull()


def parse_amount(text: Column, scale: int) -> Column:
    """Decimal(12, scale) of an amount text; NULL when unparseable or too large."""
    return stored_amount(read_amount(text, scale), scale)
