"""Data quality rules for the shop: a check suite and row-level validation of raw data."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, make_dt_interval, when

from martworks.functions.parsing import parse_money, parse_timestamp
from martworks.functions.times import timestamp_literal
from martworks.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Rule,
    Unique,
)
from martworks.operators.joins import lookup_join
from martworks.storage import materialize

# Accepted statuses for extracted orders; all are terminal.
FINAL_STATUSES = ("completed", "returned", "cancelled")

# Clock skew tolerance: how far the shop's clock may run ahead of the warehouse's.
CLOCK_GRACE = timedelta(hours=1)

PRIMARY_KEYS = {
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_order_items": "order_item_id",
    "dim_customers": "customer_id",
}

REQUIRED_COLUMNS = {
    "stg_customers": ["customer_id", "email", "created_at"],
    "stg_orders": ["order_id", "customer_id", "status", "order_date"],
    "stg_order_items": ["order_item_id", "order_id", "unit_price", "quantity"],
    "dim_customers": ["customer_id", "total_orders", "lifetime_spend"],
    "fct_daily_sales": [
        "order_day",
        "category",
        "total_orders",
        "gross_revenue",
        "net_revenue",
    ],
}

UNIQUE_KEYS = [Unique(relation, key) for relation, key in PRIMARY_KEYS.items()]
RELATIONSHIPS = [
    Relationship("stg_orders", "customer_id", "stg_customers", "customer_id"),
    Relationship("stg_order_items", "order_id", "stg_orders", "order_id"),
]
ACCEPTED_STATUS = AcceptedValues("stg_orders", "status", FINAL_STATUSES)
POSITIVE_AMOUNTS_RULE = Rule(
    "stg_order_items",
    "subtotal",
    "positive",
    "least(unit_price, quantity, subtotal) <= 0",
)
NET_WITHIN_GROSS_RULE = Rule(
    "fct_daily_sales", "net_revenue", "le_gross", "net_revenue > gross_revenue"
)


def no_future_orders(run_at: datetime, tolerance: timedelta = CLOCK_GRACE) -> Rule:
    """Build a rule that flags orders dated more than `tolerance` after `run_at`."""
    cutoff = f"TIMESTAMP_NTZ '{(run_at + tolerance).isoformat()}'"
    return Rule("stg_orders", "order_date", "no_future", f"order_date > {cutoff}")


def standard_suite(run_at: datetime) -> list[Check]:
    """Return the 29 standard staging and mart checks. Extend the list to add custom checks."""
    not_null_checks = [
        NotNull(relation, column)
        for relation, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ]
    rules = [
        ACCEPTED_STATUS,
        no_future_orders(run_at),
        POSITIVE_AMOUNTS_RULE,
        NET_WITHIN_GROSS_RULE,
    ]
    return [*UNIQUE_KEYS, *not_null_checks, *RELATIONSHIPS, *rules]


def _with_parent_flag(df: DataFrame, parents: DataFrame, join_key: str) -> DataFrame:
    """Add `_has_parent` (true if matched, else null). `parents` must be unique on `join_key`."""
    return lookup_join(
        df, parents.select(join_key, lit(True).alias("_has_parent")), join_key
    )


def _order_violation_conditions(now: Column) -> dict[str, Column]:
    """Return violation conditions for raw orders, most severe first. Requires `_has_parent`."""
    customer_id = col("customer_id")
    status = col("status")
    order_date = parse_timestamp("order_date")
    return {
        "null_customer": customer_id.isNull(),
        "unknown_customer": customer_id.isNotNull() & col("_has_parent").isNull(),
        "bad_status": status.isNull() | ~status.isin(*FINAL_STATUSES),
        "null_date": order_date.isNull(),
        "future_date": order_date
        > now + make_dt_interval(secs=lit(CLOCK_GRACE.total_seconds())),
    }


def _named(violations: Mapping[str, Column]) -> list[Column]:
    return [when(condition, name) for name, condition in violations.items()]


def deduplicate_extract(raw: DataFrame) -> DataFrame:
    """Drop exact duplicates and set `_shared_id` to true on rows that still share an ID.

    The ID must be the first column. Duplicate IDs are rare, and finding them shuffles only that
    column. Only rows with those IDs are compared on all columns, and only once.
    """
    key = raw.columns[0]

    def find_duplicate_keys(df: DataFrame) -> DataFrame:
        duplicates = df.groupBy(key).count().filter(col("count") > 1)
        return duplicates.select(key, lit(True).alias("_shared_id"))

    duplicate_keys = materialize(find_duplicate_keys(raw))
    versions = materialize(
        lookup_join(raw, duplicate_keys, key, "left_semi").distinct()
    )
    return lookup_join(versions, find_duplicate_keys(versions), key).unionByName(
        lookup_join(raw, duplicate_keys, key, "left_anti"), allowMissingColumns=True
    )


def _with_quarantine_reasons(
    df: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    """Return the raw columns plus comma-separated quarantine `reasons` (empty if valid)."""
    id_violations = {
        "null_id": col(df.columns[0]).isNull(),
        "shared_id": col("_shared_id"),
    }
    reasons = concat_ws(",", *_named({**id_violations, **violations}))
    return df.withColumn("reasons", reasons).drop("_shared_id", "_has_parent")


def is_valid() -> Column:
    """Return whether a validated row has no quarantine reasons."""
    return col("reasons") == ""


def validate_customers(customers: DataFrame) -> DataFrame:
    """Add quarantine `reasons` to raw customers returned by `deduplicate_extract`."""
    violations = {
        "null_email": col("email").isNull(),
        "null_created_at": parse_timestamp("created_at").isNull(),
    }
    return _with_quarantine_reasons(customers, violations)


def validate_orders(
    orders: DataFrame, valid_customers: DataFrame, run_at: datetime
) -> DataFrame:
    """Add quarantine `reasons` to raw orders returned by `deduplicate_extract`."""
    flagged = _with_parent_flag(orders, valid_customers, "customer_id")
    return _with_quarantine_reasons(
        flagged, _order_violation_conditions(timestamp_literal(run_at))
    )


def validate_order_items(items: DataFrame, valid_orders: DataFrame) -> DataFrame:
    """Add quarantine `reasons` to raw order lines returned by `deduplicate_extract`."""
    amounts = {
        "unit_price": parse_money("unit_price"),
        "quantity": col("quantity"),
        "subtotal": parse_money("subtotal"),
    }
    violations = {
        "unknown_order": col("_has_parent").isNull(),
        "null_category": col("category").isNull(),
        **{
            f"bad_{name}": coalesce(value <= 0, lit(True))
            for name, value in amounts.items()
        },
    }
    return _with_quarantine_reasons(
        _with_parent_flag(items, valid_orders, "order_id"), violations
    )


def validate_deliveries(deliveries: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a `verdict` to each raw order: its most severe violation at delivery, or `accepted`.

    `customers` must have one row per known `customer_id`.
    """
    flagged = _with_parent_flag(deliveries, customers, "customer_id")
    verdict = coalesce(
        *_named(_order_violation_conditions(col("delivered_at"))), lit("accepted")
    )
    return flagged.select(*deliveries.columns, verdict.alias("verdict"))
