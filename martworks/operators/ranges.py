"""Range-partitioned aggregations and joins, for results that are stored sorted by the join key.

Sorting the result of a plain join adds a shuffle and computes the join twice, because Spark first
runs it to sample the range boundaries. Here the boundaries are computed up front from the input
keys, so one shuffle per input covers the aggregation, the join and the sort.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, lit

from martworks.operators.summaries import union_all

ROWS_PER_RANGE = 1_000_000

# Number of keys sampled per range to estimate the bounds. Bounds affect only partition assignment.
_SAMPLES_PER_RANGE = 500
_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class KeyRanges:
    """A range partitioning of a numeric `key`, split at one or more ascending `bounds`.

    `crowded` indicates skew: a single key value has roughly a full range's worth of rows or more.
    """

    key: str
    bounds: Sequence[float]
    crowded: bool

    @classmethod
    def even(cls, key: str, *tables: DataFrame) -> "KeyRanges":
        """Build ranges with roughly equal row counts, reading only the tables' key column."""
        keys = union_all(table.select(key) for table in tables)
        num_rows = max(keys.count(), 1)
        cores = keys.sparkSession.sparkContext.defaultParallelism
        num_ranges = max(ceil(num_rows / ROWS_PER_RANGE), cores, 2)
        sample = keys.sample(
            min(1.0, _SAMPLES_PER_RANGE * num_ranges / num_rows), seed=0
        )
        bounds = sample.approxQuantile(
            key, [i / num_ranges for i in range(1, num_ranges)], 0.05 / num_ranges
        )
        return cls(key, sorted(set(bounds)) or [0.0], len(set(bounds)) < len(bounds))

    def group(self, df: DataFrame, *extra_keys: str | Column) -> GroupedData:
        """Group one side of a `join` by the join key and `extra_keys`.

        With skewed keys this uses a separate shuffle, so each task partially aggregates its share
        of the hot key first.
        """
        if self.crowded:
            return df.groupBy(self.key, *extra_keys)
        return self._spread(df).groupBy(self.key, *extra_keys, _RANGE_COLUMN)

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner join two DataFrames with few rows per key, producing one partition per range."""
        return (
            self._spread(left)
            .join(self._spread(right), [self.key, _RANGE_COLUMN])
            .drop(_RANGE_COLUMN)
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        if _RANGE_COLUMN in df.columns:
            return df
        bucketizer = Bucketizer(
            splits=[-inf, *self.bounds, inf], inputCol=self.key, outputCol=_RANGE_COLUMN
        )
        # A non-nullable range ID stops the join from adding a null filter that would recompute it.
        range_id = coalesce(col(_RANGE_COLUMN).cast("int"), lit(0))
        bucketed = bucketizer.transform(df.filter(col(self.key).isNotNull()))
        return bucketed.withColumn(_RANGE_COLUMN, range_id).repartitionById(
            len(self.bounds) + 1, _RANGE_COLUMN
        )
