"""Forecast daily net revenue per category from a linear trend and weekly seasonality."""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, datediff, lit, to_date, when

from martworks.defaults import RUN_AT
from martworks.functions.money import total
from martworks.functions.times import timestamp_literal
from martworks.models.marts import fct_daily_sales, is_completed
from martworks.models.staging import ORDER_ITEMS, ORDERS
from martworks.operators.calendar import each_day
from martworks.sources import Sources

DAYS_PER_WEEK = 7


def forecast_revenue(
    orders: DataFrame,
    items: DataFrame,
    start: date,
    history_days: int = 365,
    days: int = 14,
) -> DataFrame:
    """Fit a linear trend plus a level per weekday to the days before `start`, and extrapolate.

    This least squares problem has a closed form: the slope comes from regressing revenue on the
    day index centred within each weekday, and each weekday's line passes through its mean day
    index and mean revenue. Both need only per-category sums, to which days without sales
    contribute nothing, so all categories are fitted in one aggregation.
    """
    if history_days <= DAYS_PER_WEEK:
        raise ValueError(
            "A trend can only be told from the weekdays with over a week of history"
        )
    history_start = start - timedelta(days=history_days)
    indices_by_weekday = [
        range(offset, history_days, DAYS_PER_WEEK) for offset in range(DAYS_PER_WEEK)
    ]
    mean_indices = [fmean(indices) for indices in indices_by_weekday]
    sum_of_squares = sum(
        (i - mean_indices[i % DAYS_PER_WEEK]) ** 2 for i in range(history_days)
    )

    def day_index(date_col: str) -> Column:
        return datediff(to_date(date_col), lit(history_start))

    def centred_index(date_col: str) -> Column:
        return (
            day_index(date_col) - lit(mean_indices)[day_index(date_col) % DAYS_PER_WEEK]
        )

    order_date = col("order_date")
    revenue = col("net_revenue")
    in_history = (order_date >= timestamp_literal(history_start)) & (
        order_date < timestamp_literal(start)
    )
    completed_orders = orders.filter(is_completed() & in_history)
    levels = [
        total(when(day_index("order_day") % DAYS_PER_WEEK == offset, revenue)).cast(
            "double"
        )
        / len(indices)
        for offset, indices in enumerate(indices_by_weekday)
    ]
    slope = (
        coalesce(F.sum(revenue * centred_index("order_day")), lit(0.0)) / sum_of_squares
    )
    level = col("levels")[day_index("date_day") % DAYS_PER_WEEK]
    forecast = (level + col("slope") * centred_index("date_day")).alias(
        "forecast_revenue"
    )
    return (
        fct_daily_sales(completed_orders, items.filter(col("category").isNotNull()))
        .groupBy("category")
        .agg(array(*levels).alias("levels"), slope.alias("slope"))
        .select("*", each_day(start, start + timedelta(days=days)))
        .select("category", col("date_day").alias("forecast_day"), forecast)
    )


def category_revenue_forecast(
    spark: SparkSession,
    sources: Sources,
    start: date = RUN_AT.date(),
    history_days: int = 365,
    days: int = 14,
) -> DataFrame:
    """Forecast daily net revenue per category from `start`, using a year of history by default."""
    orders = ORDERS.read(spark, sources)
    items = ORDER_ITEMS.read(spark, sources)
    return forecast_revenue(orders, items, start, history_days, days)
