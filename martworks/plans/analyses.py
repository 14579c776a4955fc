"""Sales analytics, customer analytics and source profiling, computed directly from the extracts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martworks.defaults import CALENDAR_END, CALENDAR_START, RUN_AT
from martworks.models import customers, sales
from martworks.models.staging import CUSTOMERS, ORDER_ITEMS, ORDERS
from martworks.operators.profiling import profile_columns
from martworks.operators.summaries import union_all
from martworks.plans.landing import EXTRACTS
from martworks.plans.marts import sales_mart
from martworks.sources import Sources, read_source
from martworks.storage import Warehouse

BUYER_SKETCHES = "marts.daily_buyer_sketches"


def sales_rollup(spark: SparkSession, sources: Sources) -> DataFrame:
    """Aggregate sales by month and category, with subtotals and exact distinct counts per level."""
    return sales.build_sales_rollup(
        ORDERS.read(spark, sources), ORDER_ITEMS.read(spark, sources)
    )


def top_products_per_category(
    spark: SparkSession, sources: Sources, limit: int = 5
) -> DataFrame:
    """Return the top products by net revenue for each month and category."""
    return sales.top_products(
        ORDERS.read(spark, sources), ORDER_ITEMS.read(spark, sources), limit
    )


def category_revenue_velocity(
    spark: SparkSession,
    sources: Sources,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Compute net revenue per category and calendar day, with 7-day totals, growth and YTD."""
    return sales.revenue_velocity(sales_mart(spark, sources), start, end)


def order_total_reconciliation(spark: SparkSession, sources: Sources) -> DataFrame:
    """Reconcile each order's header amount with the total computed from its line items."""
    return sales.reconcile_order_totals(
        ORDERS.read(spark, sources), ORDER_ITEMS.read(spark, sources)
    )


def mart_revenue_bridge(spark: SparkSession, sources: Sources) -> DataFrame:
    """Break down the net revenue gap between the customer and sales marts by data quality issue."""
    staged_dfs = (
        model.read(spark, sources) for model in (CUSTOMERS, ORDERS, ORDER_ITEMS)
    )
    return sales.revenue_bridge(*staged_dfs)


def approx_order_value_quantiles(spark: SparkSession, sources: Sources) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month and status."""
    return sales.order_value_quantiles(ORDERS.read(spark, sources))


def customer_cohort_retention(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts defined by first order month."""
    return customers.cohort_retention(ORDERS.read(spark, sources))


def customer_rfm_scores(
    spark: SparkSession, sources: Sources, run_at: datetime = RUN_AT
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(ORDERS.read(spark, sources), run_at)


def customer_revenue_share(spark: SparkSession, sources: Sources) -> DataFrame:
    """Rank all buyers by lifetime spend, with individual and cumulative revenue share."""
    return customers.revenue_share(ORDERS.read(spark, sources))


def customer_identity_clusters(spark: SparkSession, sources: Sources) -> DataFrame:
    """Cluster accounts that are linked by a shared current or historical email address."""
    accounts = union_all(
        read_source(spark, sources, name).select("customer_id", "email")
        for name in ("raw_customers", "raw_customer_extracts")
    )
    return customers.identity_clusters(accounts)


def approx_active_customers(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Store daily buyer sketches and use them to estimate distinct buyers per period."""
    sketches = customers.daily_buyer_sketches(ORDERS.read(spark, sources))
    stored_sketches = Warehouse(spark, warehouse_dir).rebuild(BUYER_SKETCHES, sketches)
    return customers.active_customers(stored_sketches)


def approx_source_profile(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute row, null and approximate distinct counts for each column of the raw extracts."""
    profiles = {
        name: profile_columns(read_source(spark, sources, name)) for name in EXTRACTS
    }
    return union_all(
        profile.select(lit(name).alias("table_name"), "*")
        for name, profile in profiles.items()
    )
