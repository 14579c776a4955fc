"""Build the customer and daily sales marts from staged data.

Only completed orders count as revenue. Rows are not deduplicated here; duplicates are reported by
the data quality checks or removed by the quarantine step.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from martworks.functions.money import TOTAL_TYPE, total_or_zero, total_if
from martworks.functions.times import day_start
from martworks.operators.joins import lookup_join
from martworks.operators.ranges import KeyRanges
from martworks.operators.summaries import union_all


def is_completed(status_col: str = "status") -> Column:
    """Return whether an order is completed and therefore counts as revenue."""
    return col(status_col) == "completed"


def order_day() -> Column:
    """Truncate `order_date` to the daily grain of the sales mart."""
    return day_start("order_date").alias("order_day")


def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Aggregate order count, first and latest dates, and completed-order spend per customer."""
    return (
        orders.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            total_if(is_completed(), "total_amount").alias("lifetime_spend"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("most_recent_order_date"),
        )
    )


def update_order_stats(
    stats: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update `customer_order_stats` using only the removed and added orders.

    Counts and spend are exact. Dates are exact unless a customer's first or latest order was
    removed and no added order replaces it, in which case `dates_unknown` is true.
    """
    first_col = "first_order_date"
    latest_col = "most_recent_order_date"
    stats_by_side = {
        "stored": stats,
        "gained": customer_order_stats(added),
        "lost": customer_order_stats(removed),
    }
    is_removed = col("side") == "lost"
    is_added = col("side") == "gained"

    def net_total(metric: str) -> Column:
        return F.sum(when(is_removed, -col(metric)).otherwise(col(metric))).alias(
            metric
        )

    def date_bound(agg_fn: Callable, date_col: str) -> Column:
        return agg_fn(when(~is_removed, col(date_col)))

    def is_invalidated(agg_fn: Callable, date_col: str) -> Column:
        removed_date, added_date = (
            agg_fn(when(cond, col(date_col))) for cond in (is_removed, is_added)
        )
        return date_bound(agg_fn, date_col).eqNullSafe(removed_date) & ~date_bound(
            agg_fn, date_col
        ).eqNullSafe(added_date)

    return (
        union_all(
            df.withColumn("side", lit(side)) for side, df in stats_by_side.items()
        )
        .groupBy("customer_id")
        .agg(
            net_total("total_orders"),
            net_total("lifetime_spend"),
            date_bound(F.min, first_col).alias(first_col),
            date_bound(F.max, latest_col).alias(latest_col),
            (
                is_invalidated(F.min, first_col) | is_invalidated(F.max, latest_col)
            ).alias("dates_unknown"),
        )
    )


def dim_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add order metrics to each customer row. Customers without orders get zeros and null dates."""
    return lookup_join(customers, customer_order_stats(orders), "customer_id").select(
        "customer_id",
        "customer_name",
        "email",
        "country",
        col("created_at").alias("registered_at"),
        coalesce("total_orders", lit(0)).alias("total_orders"),
        total_or_zero("lifetime_spend").alias("lifetime_spend"),
        "first_order_date",
        "most_recent_order_date",
    )


@dataclass(frozen=True, eq=False)
class PreaggregatedLines:
    """Precomputed `aggregate_lines` output, for reuse across multiple joins to orders."""

    rows: DataFrame


def _group_by_order(
    df: DataFrame, keys: Sequence[str | Column], ranges: KeyRanges | None
) -> GroupedData:
    return ranges.group(df, *keys) if ranges else df.groupBy("order_id", *keys)


def aggregate_lines(
    items: DataFrame, line_keys: Sequence[str], ranges: KeyRanges | None = None
) -> DataFrame:
    """Sum `quantity` and `subtotal` by `order_id` and `line_keys`."""
    return _group_by_order(items, line_keys, ranges).agg(
        F.sum("quantity").alias("quantity"), F.sum("subtotal").alias("subtotal")
    )


def join_order_lines(
    orders: DataFrame,
    items: DataFrame | PreaggregatedLines,
    order_keys: Sequence[str | Column],
    line_keys: Sequence[str],
    *order_aggs: Column,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Join orders to their lines, returning one row per `order_id` and combination of keys.

    Both sides are pre-aggregated, so an order ID with n rows and m lines costs n + m rather than
    n * m, and no order skews the shuffle. Each row holds the summed `quantity` and `subtotal`, the
    number of order rows (`headers`) and how many of them are completed (`completed_headers`).
    `sales_totals` uses these to reproduce the totals of a row-level join. `order_aggs` are extra
    aggregates over the order rows. `PreaggregatedLines` must be grouped by the same `line_keys`.
    If `ranges` is given, each output partition holds one `order_id` range.
    """
    headers = _group_by_order(orders, order_keys, ranges).agg(
        count("*").alias("headers"),
        count_if(is_completed()).alias("completed_headers"),
        *order_aggs,
    )
    lines = (
        items.rows
        if isinstance(items, PreaggregatedLines)
        else aggregate_lines(items, line_keys, ranges)
    )
    return ranges.join(headers, lines) if ranges else headers.join(lines, "order_id")


def sales_terms() -> dict[str, Column]:
    """Return expressions for the units, gross and net revenue of a `join_order_lines` row."""
    headers = col("headers")
    completed = col("completed_headers")
    subtotal = col("subtotal")
    return {
        "items_sold": col("quantity") * headers,
        "gross_revenue": (subtotal * headers).cast(TOTAL_TYPE),
        "net_revenue": coalesce(
            subtotal * completed, when(completed < headers, 0)
        ).cast(TOTAL_TYPE),
    }


def sales_totals() -> list[Column]:
    """Sum each `sales_terms` expression. A sum is null only if all its inputs are null."""
    return [F.sum(expr).alias(name) for name, expr in sales_terms().items()]


def daily_order_lines(
    orders: DataFrame,
    items: DataFrame | PreaggregatedLines,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Apply `join_order_lines` with day and category as the grouping keys."""
    return join_order_lines(orders, items, [order_day()], ["category"], ranges=ranges)


def fct_daily_sales(
    orders: DataFrame, items: DataFrame | PreaggregatedLines
) -> DataFrame:
    """Aggregate distinct orders, units, gross and net revenue by day and category.

    Null keys form their own groups.
    """
    # An order has one row per group, so the row count equals the distinct order count.
    grouped = daily_order_lines(orders, items).groupBy("order_day", "category")
    return grouped.agg(count("*").alias("total_orders"), *sales_totals())


def dim_products(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build the product dimension, with sales metrics, from order lines.

    Products with no matching order get zeros and null dates. Name and category each use the most
    frequent value, with ties broken by the smallest value. Orders and lines are pre-aggregated
    before the join; see `join_order_lines`.
    """
    items = items.filter(col("product_id").isNotNull())
    attribute_values = items.unpivot(
        "product_id", ["product_name", "category"], "column", "value"
    )
    attribute_values = attribute_values.groupBy("product_id", "column", "value").count()

    def get_mode(column: str) -> Column:
        has_value = (col("column") == column) & col("value").isNotNull()
        return F.min(when(has_value, struct(-col("count"), "value")))["value"].alias(
            column
        )

    date_aggs = F.min("order_date").alias("first"), F.max("order_date").alias("latest")
    sales = (
        join_order_lines(orders, items, [], ["product_id"], *date_aggs)
        .groupBy("product_id")
        .agg(
            count("*").alias("total_orders"),
            *sales_totals(),
            F.min("first").alias("first_order_date"),
            F.max("latest").alias("most_recent_order_date"),
        )
    )
    products = attribute_values.groupBy("product_id").agg(
        get_mode("product_name"), get_mode("category")
    )
    filled = products.join(sales, "product_id", "left").fillna(
        0, ["total_orders", "items_sold"]
    )
    return filled.withColumns(
        {name: total_or_zero(name) for name in ("gross_revenue", "net_revenue")}
    )


def sort_newest_first(daily_sales: DataFrame) -> DataFrame:
    """Sort the sales mart by day descending, then category ascending, with nulls last."""
    return daily_sales.orderBy(desc_nulls_last("order_day"), asc_nulls_last("category"))
