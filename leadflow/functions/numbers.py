"""Percentage and currency expressions that follow the report's rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is exact to the cent. A precision of 24 lets Spark widen sums without rounding.
MONEY_TYPE = "decimal(24,2)"

# A finite decimal number, with an optional sign and exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def zero_if_null(column: Column | str) -> Column:
    """Return a numeric column with nulls coalesced to 0."""
    return F.coalesce(column, F.lit(0))


def rounded_percent(part: Column, total: Column) -> Column:
    """Return `part` as an integer percentage of `total`, rounding ties up; null if `total` is 0.

    The floating-point operations run in the same order as in a browser, which affects the result:
    23 of 40 gives 57, and -1 of 8 gives -12.
    """
    return F.floor(F.try_divide(part.cast("double"), total.cast("double")) * 100 + 0.5)


def percent_of_leads(part: Column, lead_count: Column) -> Column:
    """Return `rounded_percent` if `lead_count` is positive, otherwise 0."""
    return F.when(lead_count > 0, rounded_percent(part, lead_count)).otherwise(0)


def parse_money(text: Column) -> Column:
    """Parse a decimal string and round to cents, ties away from zero; null for invalid input."""
    # Rescaling 1e-999999999 as a decimal would hang, so check the magnitude as a double first.
    magnitude = F.abs(text.try_cast("double"))
    amount = F.when(magnitude < 0.001, F.lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e30, text.try_cast(MONEY_TYPE)
    )
    return F.when(text.rlike(rf"^\s*{DECIMAL_PATTERN}\s*\z"), amount)


def divide_money(amount: Column, count: Column) -> Column:
    """Return `amount / count` rounded to cents, ties away from zero; 0 if `count` is 0.

    Decimal division rounds to a limited scale, and double rounding can be off by a cent.
    Subtracting the remainder first makes the division exact.
    """
    numerator = F.abs(amount) * 200 + count
    denominator = F.try_multiply(count, F.lit(2))
    cents = F.try_divide(numerator - F.try_mod(numerator, denominator), denominator)
    signed_cents = F.when(amount < 0, -cents).otherwise(cents)
    return F.coalesce(signed_cents / 100, F.lit(0)).cast("decimal(34,2)")
