"""Exact money arithmetic. Amounts stay decimal until a ratio is computed."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

TOTAL_TYPE = "decimal(38,2)"


def total_or_zero(amount: Column | str) -> Column:
    """Cast the amount to `TOTAL_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return total_or_zero(F.sum(amount))


def total_if(condition: Column, amount_col: str) -> Column:
    """Compute `total` over the rows that match the condition."""
    return total(when(condition, col(amount_col)))


def sum_cents(cents_col: str) -> Column:
    """Sum integer cents into a decimal amount without bigint overflow; null if all are null."""
    return F.sum(col(cents_col).cast("decimal(20,0)")) * lit(Decimal("0.01"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0.

    Integer cents are exact as doubles while 0.01 is not, so dividing in cents gives the double
    nearest to the true quotient, and an exact half cent still rounds correctly for display.
    """
    return try_divide(
        (numerator * 100).cast("double"), (denominator * 100).cast("double")
    )


def percent_of(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`; 0 if `part` is null or `whole` is not positive."""
    return coalesce(when(whole > 0, safe_divide(part * 100, whole)), lit(0.0))


def scale_to_width(value: Column, max_value: Column, width: int) -> Column:
    """Scale `value` so that `max_value` maps to `width`, truncating toward zero.

    Return 0 if `value` is null or `max_value` is not positive.
    """
    scaled = when(max_value > 0, call_function("div", value * width, max_value))
    return coalesce(scaled, lit(0)).cast("int")
