"""Top-N selection and scalable ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, floor, row_number

from martworks.operators.windows import BlockedWindow


def get_top_n(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows, with a 1-based `position` as the first column.

    The limit is applied before ranking, so each task shuffles only its local top rows.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def compute_value_ranks(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    descending: bool = False,
    step: int = 100,
) -> DataFrame:
    """Rank each distinct non-null value without a single-partition sort.

    In the result, `rows` counts the rows with the value, `rows_before` counts the rows that sort
    strictly before it, and `running_sum` is the sum over both. Values are ranked in blocks of width
    `step`, so for monetary amounts a block holds at most 100 * `step` distinct values.
    """
    value = col(value_col)
    window = BlockedWindow(
        by, [value.desc() if descending else value], floor(value / step)
    )
    counts = (
        df.filter(value.isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("rows"))
    )
    running_totals = window.with_running_totals(
        counts, rows_before=col("rows"), running_sum=value * col("rows")
    )
    return running_totals.withColumn("rows_before", col("rows_before") - col("rows"))
