"""Executive reports.

If `warehouse_dir` is given, reports read only its stored marts. Otherwise they are computed from
the sources, which is as expensive as building the marts.
"""

from pyspark.sql import DataFrame, SparkSession

from martworks.models import reports
from martworks.models.dashboard import build_dashboard_panels
from martworks.plans.marts import (
    DIM_CUSTOMERS,
    FCT_DAILY_SALES,
    customer_mart,
    sales_mart,
    prepare_warehouse_with_marts,
)
from martworks.sources import Sources


def kpi_summary(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row: customers, net revenue, orders, average lifetime value, days with sales."""
    return reports.kpi_summary(
        customer_mart(spark, sources, warehouse_dir),
        sales_mart(spark, sources, warehouse_dir),
    )


def category_performance(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Return orders, units, revenue and share of net revenue per category."""
    return reports.category_performance(sales_mart(spark, sources, warehouse_dir))


def top_customers(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    limit: int = 5,
) -> DataFrame:
    """Return the top customers by lifetime spend."""
    return reports.top_customers(customer_mart(spark, sources, warehouse_dir), limit)


def recent_category_sales(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    limit: int = 6,
) -> DataFrame:
    """Return the latest sales mart rows, ordered by descending revenue within each day."""
    return reports.recent_category_sales(
        sales_mart(spark, sources, warehouse_dir), limit
    )


def recent_daily_trend(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    days: int = 6,
) -> DataFrame:
    """Return orders and net revenue for the most recent days with sales."""
    return reports.recent_daily_trend(sales_mart(spark, sources, warehouse_dir), days)


def executive_dashboard(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the four executive dashboard panels as display text, reading only the stored marts.

    Raises `MissingTableError` if the given warehouse has no marts.
    """
    warehouse = prepare_warehouse_with_marts(
        spark, sources, warehouse_dir, DIM_CUSTOMERS, FCT_DAILY_SALES
    )
    return build_dashboard_panels(
        warehouse.read(DIM_CUSTOMERS), warehouse.read(FCT_DAILY_SALES)
    )
