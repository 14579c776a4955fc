"""Jobs that run the data quality suite and list the violations for each type of check."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from martworks.defaults import RUN_AT
from martworks.models import quality
from martworks.models.staging import ORDER_ITEMS, ORDERS
from martworks.operators.checks import Check, NotNull, run_checks
from martworks.operators.summaries import union_all
from martworks.plans.marts import sales_mart, build_relations_from_sources
from martworks.plans.staging import EXTRACT_MODELS
from martworks.sources import Sources
from martworks.storage import Warehouse, materialize


def _read_staged_extracts(
    spark: SparkSession, sources: Sources
) -> dict[str, DataFrame]:
    return {model.name: model.read(spark, sources) for model in EXTRACT_MODELS}


def contract_report(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    run_at: datetime = RUN_AT,
    extra_checks: Sequence[Check] = (),
) -> DataFrame:
    """Run the standard checks and `extra_checks` on staging and marts; return one row per check.

    Validates the published relations if `warehouse_dir` is given, otherwise builds them from the
    sources. Pass the report to `martworks.operators.checks.format_failed_checks` to summarize
    failures across the suite.
    """
    suite = [*quality.standard_suite(run_at), *extra_checks]
    if warehouse_dir is None:
        relations = build_relations_from_sources(spark, sources)
        # Materialize to avoid recomputation: key and non-key columns are checked in separate scans.
        relations["dim_customers"] = materialize(relations["dim_customers"])
        return run_checks(relations, suite)
    return run_checks(Warehouse(spark, warehouse_dir).attach(), suite)


def check_unique_keys(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the duplicate primary key values in each relation."""
    relations = build_relations_from_sources(spark, sources)
    return union_all(
        check.violations(relations).select(
            lit(check.relation).alias("relation"),
            col(check.column).alias("key_value"),
            "occurrences",
        )
        for check in quality.UNIQUE_KEYS
    )


def check_not_null(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each null in a required staging column, with its row's primary key."""

    def find_nulls(relation: str, df: DataFrame) -> DataFrame:
        required_cols = quality.REQUIRED_COLUMNS[relation]
        null_cols = array(
            *(when(NotNull(relation, c).broken(), c) for c in required_cols)
        )
        return df.select(
            lit(relation).alias("relation"),
            explode(null_cols).alias("column_name"),
            col(quality.PRIMARY_KEYS[relation]).alias("row_id"),
        ).filter(col("column_name").isNotNull())

    return union_all(
        find_nulls(relation, df)
        for relation, df in _read_staged_extracts(spark, sources).items()
    )


def check_relationships(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return foreign key violations: orders with no customer and line items with no order."""
    relations = _read_staged_extracts(spark, sources)
    return union_all(
        check.violations(relations).select(
            lit(check.relation).alias("relation"),
            col(quality.PRIMARY_KEYS[check.relation]).alias("row_id"),
            col(check.column).alias("missing_key"),
        )
        for check in quality.RELATIONSHIPS
    )


def check_accepted_status(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return orders whose status does not exactly match an accepted value."""
    orders = ORDERS.read(spark, sources)
    return orders.filter(quality.ACCEPTED_STATUS.broken()).select("order_id", "status")


def check_no_future_orders(
    spark: SparkSession, sources: Sources, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return orders dated more than an hour after `run_at`."""
    future_orders = ORDERS.read(spark, sources).filter(
        quality.no_future_orders(run_at).broken()
    )
    return future_orders.select("order_id", "customer_id", "order_date")


def check_positive_item_amounts(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return line items whose price, quantity or subtotal is zero or negative."""
    items = ORDER_ITEMS.read(spark, sources)
    return items.filter(quality.POSITIVE_AMOUNTS_RULE.broken()).drop(
        "product_id", "category"
    )


def check_net_le_gross(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return sales mart rows whose net revenue exceeds their gross revenue."""
    violations = sales_mart(spark, sources).filter(
        quality.NET_WITHIN_GROSS_RULE.broken()
    )
    return violations.select("order_day", "category", "gross_revenue", "net_revenue")
