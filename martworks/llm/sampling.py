"""Deterministic, size-limited stratified sampling for training classifiers."""

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    try_element_at,
    xxhash64,
)

# Capped because models store per-class parameters and are sent to every task.
MAX_CLASSES = 512

_HASH_RANGE = 2**53


def count_rows_per_class(df: DataFrame, label: str) -> dict[Any, int]:
    """Return the row count for each non-null label, sorted by label.

    Raises `ValueError` if there are more than `MAX_CLASSES` distinct labels.
    """
    class_counts = (
        df.filter(col(label).isNotNull()).groupBy(label).count().take(MAX_CLASSES + 1)
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"The column {label} has more than {MAX_CLASSES} different values"
        )
    return dict(sorted(map(tuple, class_counts)))


def sample_per_class(
    df: DataFrame,
    key: str,
    label: str,
    class_counts: dict[Any, int],
    max_per_class: int,
) -> DataFrame:
    """Sample up to `max_per_class` rows for each label in `class_counts`, adding a `rank` column.

    Rows are selected by a hash of `key`. Each class is first downsampled to slightly more than
    `max_per_class` rows, so the window partitions stay small regardless of class size.
    """
    oversample_size = max_per_class + 6 * max_per_class**0.5 + 10
    hash_thresholds = map_from_arrays(
        lit(list(class_counts)).cast(
            f"array<{df.schema[label].dataType.simpleString()}>"
        ),
        lit(
            [_HASH_RANGE * oversample_size / count for count in class_counts.values()]
        ).cast("array<double>"),
    )
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    rank = row_number().over(Window.partitionBy(label).orderBy(key_hash, *df.columns))
    downsampled = df.filter(
        key_hash < try_element_at(hash_thresholds, col(label))
    ).distinct()
    return downsampled.withColumn("rank", rank).filter(col("rank") <= max_per_class)
