"""Ordered window functions that handle skew by splitting a key's rows across tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from martworks.operators.joins import lookup_join
from martworks.storage import materialize

# Skew threshold: a key with more rows than this is split across tasks.
ROWS_PER_TASK = 100_000


@dataclass(frozen=True, eq=False)
class BlockedWindow:
    """Equivalent of `partitionBy(keys).orderBy(order)` that is evaluated block by block.

    `block` must be non-null and split the sort order into contiguous ranges. Each block is
    processed independently, then only a key's boundary rows (the first and last of each block) are
    shuffled together to propagate values between blocks. `order` must have no ties within a key.
    If `block` is None, this is a regular window.
    """

    keys: Sequence[str]
    order: Sequence[str | Column]
    block: Column | None = None

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a `previous` struct with the preceding row's `columns`; null on a key's first row."""
        return self._with_neighbour(df, "previous", lag, struct(*columns))

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a `next` struct with the following row's `columns`; null on a key's last row."""
        return self._with_neighbour(df, "next", lead, struct(*columns))

    def with_running_totals(self, df: DataFrame, **amounts: Column) -> DataFrame:
        """Add a per-key running total of each non-null amount, including the current row."""
        block_cols = [] if self.block is None else [self.block]
        window = self._over(*block_cols).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        if self.block is None:
            return df.withColumns(totals)

        df = df.withColumns(totals | {"_lane": self._lane(lead)})
        prior_blocks = self._over("_lane").rowsBetween(Window.unboundedPreceding, -1)
        is_last = col("_lane").isNull()
        offsets = {
            f"_{name}": when(is_last, F.sum(name).over(prior_blocks))
            for name in amounts
        }
        block_window = Window.partitionBy(*self.keys, self.block)
        adjusted_totals = {
            name: col(name) + coalesce(F.max(f"_{name}").over(block_window), lit(0))
            for name in amounts
        }
        return (
            df.withColumns(offsets).withColumns(adjusted_totals).drop("_lane", *offsets)
        )

    def _over(self, *extra_keys: str | Column) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _lane(self, *offset_fns: Callable[[Column], Column]) -> Column:
        """Return a partition key that is null for boundary rows and the block for all others.

        This puts a key's boundary rows in the same window partition. `F.lag` selects the first row
        of each block and `F.lead` the last.
        """
        is_interior = lit(True)
        for offset_fn in offset_fns:
            is_interior &= offset_fn(lit(1)).over(self._over(self.block)).isNotNull()
        return when(is_interior, self.block)

    def _with_neighbour(
        self,
        df: DataFrame,
        name: str,
        offset_fn: Callable[[Column], Column],
        value: Column,
    ) -> DataFrame:
        if self.block is None:
            return df.withColumn(name, offset_fn(value).over(self._over()))
        in_block_value = offset_fn(value).over(self._over(self.block))
        cross_block_value = offset_fn(value).over(self._over("_lane"))
        df = df.withColumns({name: in_block_value, "_lane": self._lane(lag, lead)})
        return df.withColumn(name, coalesce(name, cross_block_value)).drop("_lane")


def apply_ordered_window(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    transform: Callable[[BlockedWindow, DataFrame], DataFrame],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Deduplicate `df` and apply `transform` with an ordered window over each non-null key.

    Rows per key are counted eagerly to detect skew. Non-skewed keys need one shuffle. Skewed keys
    are range-partitioned into evenly sized blocks, even if their sort values are tightly clustered.
    """

    def apply_regular_window(df: DataFrame) -> DataFrame:
        return transform(BlockedWindow([key], order_by), df.repartition(key).distinct())

    skewed_keys = df.groupBy(key).count().filter(col("count") > rows_per_task)
    if skewed_keys.isEmpty():
        return apply_regular_window(df)

    skewed_keys = materialize(skewed_keys)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks_df = (
        lookup_join(df, skewed_keys, key, "left_semi")
        .distinct()
        .repartitionByRange(num_partitions, key, *order_by)
        .withColumn("_block", spark_partition_id())
    )
    skewed_df = transform(
        BlockedWindow([key], order_by, col("_block")), blocks_df
    ).drop("_block")
    return apply_regular_window(
        lookup_join(df, skewed_keys, key, "left_anti")
    ).unionByName(skewed_df)
