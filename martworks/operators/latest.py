"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the full row with the highest `order_by` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result does not depend on input order. This uses an
    aggregate rather than a ranking window: partial aggregation keeps one row per key in each task
    before the shuffle, so a heavily skewed key costs no more than any other. Select the columns
    you need first, because Spark does not prune columns inside the aggregate.
    """
    used_cols = {key, *(column for column in order_by if isinstance(column, str))}
    tiebreak_cols = [column for column in df.columns if column not in used_cols]
    latest = df.groupBy(key).agg(
        F.max(struct(*order_by, *tiebreak_cols)).alias("_latest")
    )
    return latest.select(key, "_latest.*").select(*df.columns)
