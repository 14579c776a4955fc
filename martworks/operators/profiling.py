"""Column profiling in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    struct,
    when,
    xxhash64,
)

from martworks.operators.summaries import aggregate_to_rows

# 2^14 registers: a standard error of about 0.8% in a sketch of at most 16 KB.
SKETCH_PRECISION = 14


def build_hll_sketch(column: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null values, of any type."""
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), SKETCH_PRECISION)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact `row_count` and `null_count`, plus `approx_distinct`."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            hll_sketch_estimate(build_hll_sketch(col(name))).alias("approx_distinct"),
        )
        for name in df.columns
    ]
    return aggregate_to_rows(df, profiles)
