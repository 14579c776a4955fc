"""Type casting for raw values. Malformed values become null, so they never fail a load.

The rules are defined as SQL strings because the catalog's staging views also use them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Spark's cast alone would also accept "2026", "2026-1-1T1:2:3" and year zero, and would drop a
# time zone offset without applying it.
ISO_TIMESTAMP_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?)?$"


def timestamp_sql(column: str) -> str:
    """Return SQL that parses naive ISO 8601 text as TIMESTAMP_NTZ. Dates parse as midnight."""
    return f"CASE WHEN {column} RLIKE '{ISO_TIMESTAMP_PATTERN}' THEN try_cast({column} AS TIMESTAMP_NTZ) END"


def money_sql(column: str, precision: int = 10) -> str:
    """Return SQL that casts a double to a scale-2 decimal, rounding ties away from zero."""
    return f"try_cast({column} AS DECIMAL({precision}, 2))"


def cents_sql(column: str) -> str:
    """Return SQL for the same amount as `money_sql`, in cents as a bigint.

    Casting a double to decimal goes through a string, which is slow. It is only needed for values
    that are near a half cent or may overflow; all others are rounded directly to the nearest cent.
    """
    rounded_cents = f"rint({column} * 100)"
    use_fast_path = (
        f"abs({rounded_cents}) < 1e10 AND abs({column} * 100 - {rounded_cents}) < 0.49"
    )
    return f"if({use_fast_path}, bigint({rounded_cents}), bigint({money_sql(column)} * 100))"


def parse_timestamp(column: str) -> Column:
    """Apply `timestamp_sql`, keeping the column name."""
    return expr(timestamp_sql(column)).alias(column)


def parse_money(column: str, precision: int = 10) -> Column:
    """Apply `money_sql`, keeping the column name. NaN, infinity and overflow become null."""
    return expr(money_sql(column, precision)).alias(column)
