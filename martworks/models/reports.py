"""Executive reports. They read only the marts, and window functions run only over report rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    row_number,
)

from martworks.functions.money import percent_of, safe_divide, scale_to_width, total
from martworks.operators.ranking import get_top_n

# Maximum bar length in each chart.
CATEGORY_BAR_WIDTH = 25
TREND_BAR_WIDTH = 20


def _bar_length(value_col: str, width: int) -> Column:
    return scale_to_width(
        col(value_col), F.max(value_col).over(Window.partitionBy()), width
    )


def count_active_days(daily_sales: DataFrame) -> DataFrame:
    """Return a single row with the number of days that have sales."""
    return daily_sales.agg(count_distinct("order_day").alias("active_days"))


def kpi_summary(customers: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Return a single row of KPIs. Average lifetime value includes customers with no spend."""
    revenue = total("lifetime_spend")
    return customers.agg(
        count("*").alias("total_customers"),
        revenue.alias("total_revenue"),
        coalesce(F.sum("total_orders"), lit(0)).alias("total_orders"),
        coalesce(safe_divide(revenue, count("*")), lit(0.0)).alias("avg_customer_ltv"),
    ).withColumn("active_days", count_active_days(daily_sales).scalar())


def category_performance(daily_sales: DataFrame) -> DataFrame:
    """Return totals per category, with rank, share and bar length based on net revenue."""
    totals = daily_sales.groupBy("category").agg(
        F.sum("total_orders").alias("orders"),
        F.sum("items_sold").alias("units_sold"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("gross_revenue").alias("gross_revenue"),
    )
    rank_window = Window.orderBy(
        desc_nulls_last("net_revenue"), asc_nulls_last("category")
    )
    total_revenue = F.sum("net_revenue").over(Window.partitionBy())
    return totals.select(
        "category",
        row_number().over(rank_window).alias("position"),
        "orders",
        "units_sold",
        "net_revenue",
        "gross_revenue",
        percent_of(col("net_revenue"), total_revenue).alias("revenue_share_pct"),
        _bar_length("net_revenue", CATEGORY_BAR_WIDTH).alias("bar_length"),
    ).orderBy("position")


def top_customers(customers: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top customers by lifetime spend."""
    id_cols = ["customer_id", "customer_name", "country"]
    metric_cols = [
        "total_orders",
        "lifetime_spend",
        "first_order_date",
        "most_recent_order_date",
    ]
    order_by = [desc("lifetime_spend"), *map(asc_nulls_last, id_cols)]
    return get_top_n(customers.select(*id_cols, *metric_cols), order_by, limit)


def recent_category_sales(daily_sales: DataFrame, limit: int = 6) -> DataFrame:
    """Return the latest sales mart rows, ordered by descending net revenue within each day."""
    order_by = [
        desc_nulls_last("order_day"),
        desc_nulls_last("net_revenue"),
        asc_nulls_last("category"),
    ]
    return get_top_n(daily_sales.drop("gross_revenue"), order_by, limit)


def daily_totals(daily_sales: DataFrame) -> DataFrame:
    """Return orders and net revenue per day. An order counts once for each of its categories."""
    return daily_sales.groupBy("order_day").agg(
        F.sum("total_orders").alias("daily_orders"),
        F.sum("net_revenue").alias("daily_revenue"),
    )


def recent_daily_trend(daily_sales: DataFrame, days: int = 6) -> DataFrame:
    """Return `daily_totals` for the latest days with sales, with bars scaled to their maximum."""
    latest = get_top_n(daily_totals(daily_sales), [desc_nulls_last("order_day")], days)
    return latest.withColumn(
        "bar_length", _bar_length("daily_revenue", TREND_BAR_WIDTH)
    )
