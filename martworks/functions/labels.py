"""Display formatting for reports. Nulls propagate, and ties round away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, to_date


def format_count(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. `1,250`."""
    return format_number(count, 0)


def format_money(amount: Column | str) -> Column:
    """Format an amount in dollars, e.g. `$1,234.50` or `$-3.00`."""
    return concat(lit("$"), format_number(F.round(amount, 2), 2))


def format_percent(percent: Column | str) -> Column:
    """Format a percentage to one decimal place, e.g. `12.3%`."""
    return concat(F.round(percent, 1).cast("decimal(38,1)").cast("string"), lit("%"))


def format_date(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO date, e.g. `2026-07-31`."""
    return to_date(timestamp).cast("string")
