"""Helpers for building the summary tables returned by jobs and checks."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit


def build_summary_row(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Aggregate `df` into one row, treating strings as literals and Columns as aggregates."""
    return df.agg(*(lit(value).alias(name) for name, value in columns.items()))


def aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Return one row per struct of aggregates, computed in a single scan of `df`."""
    return df.agg(array(*agg_structs).alias("results")).select(inline("results"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)
