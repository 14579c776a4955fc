"""Format the executive reports as display-ready rows so every front end shows the same text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, format_string, lit, when

from martworks.functions.labels import (
    format_count,
    format_date,
    format_money,
    format_percent,
)
from martworks.models import reports
from martworks.operators.summaries import union_all


def _format_panel(
    name: str,
    report: DataFrame,
    label: Column,
    orders: Column,
    revenue: str,
    detail: Column,
) -> DataFrame:
    bar_length = col("bar_length") if "bar_length" in report.columns else lit(None)
    return report.select(
        lit(name).alias("panel"),
        "position",
        label.alias("label"),
        orders.alias("orders_text"),
        format_money(revenue).alias("revenue_text"),
        detail.cast("string").alias("detail"),
        bar_length.cast("int").alias("bar_length"),
    )


def build_dashboard_panels(customers: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Build the rows for the `kpi`, `category`, `customer` and `trend` panels."""
    kpi = _format_panel(
        "kpi",
        reports.kpi_summary(customers, daily_sales).withColumn("position", lit(1)),
        label=format_string(
            "%s customers, %d days", format_count("total_customers"), "active_days"
        ),
        orders=format_count("total_orders"),
        revenue="total_revenue",
        detail=format_money("avg_customer_ltv"),
    )
    category = _format_panel(
        "category",
        reports.category_performance(daily_sales),
        label=col("category"),
        orders=format_count("orders"),
        revenue="net_revenue",
        detail=format_percent("revenue_share_pct"),
    )
    customer = _format_panel(
        "customer",
        reports.top_customers(customers),
        label=col("customer_name"),
        orders=col("total_orders").cast("string"),
        revenue="lifetime_spend",
        detail=concat_ws(
            " ",
            when(col("country") != "", col("country")).otherwise("N/A"),
            coalesce(format_date("first_order_date"), lit("-")),
            coalesce(format_date("most_recent_order_date"), lit("-")),
        ),
    )
    trend = _format_panel(
        "trend",
        reports.recent_daily_trend(daily_sales),
        label=format_date("order_day"),
        orders=format_count("daily_orders"),
        revenue="daily_revenue",
        detail=lit(None),
    )
    return union_all([kpi, category, customer, trend])
