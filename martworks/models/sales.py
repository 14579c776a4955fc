"""Sales analyses beyond the daily mart, built from staged orders and line items."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    grouping_id,
    lag,
    lit,
    map_from_entries,
    percentile_approx,
    row_number,
    struct,
    to_date,
    try_element_at,
    when,
)

from martworks.functions.money import TOTAL_TYPE, total_or_zero, safe_divide, total
from martworks.functions.times import month_start
from martworks.models.marts import is_completed, join_order_lines, sales_totals
from martworks.operators.calendar import each_day
from martworks.operators.joins import lookup_join
from martworks.operators.summaries import aggregate_to_rows
from martworks.storage import materialize

# Limits the relative rank error of approximate quantiles to 1/10,000 per group.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Rollup levels and their grouping keys, in Spark's grouping ID order.
ROLLUP_LEVELS = {
    "month_category": ["order_month", "category"],
    "month": ["order_month"],
    "category": ["category"],
    "total": [],
}
_CELL_KEYS = ROLLUP_LEVELS["month_category"]


def _order_month() -> Column:
    return month_start("order_date").alias("order_month")


def _fill_null_sales(sales: DataFrame) -> DataFrame:
    revenue_cols = {
        name: total_or_zero(name) for name in ("gross_revenue", "net_revenue")
    }
    return sales.withColumns(
        {"items_sold": coalesce("items_sold", lit(0)), **revenue_cols}
    )


def _aggregate_cells(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate by month and category. Input rows must be unique on those columns and `key`.

    At each rollup level, a `key` value is counted only in the first month/category cell where it
    appears in its group. Unlike distinct counts, these counts are additive across cells.
    """

    def is_first(group_cols: list[str]) -> Column:
        sort_cols = [name for name in _CELL_KEYS if name not in group_cols]
        if not sort_cols:
            return lit(True)
        return (
            row_number().over(Window.partitionBy(key, *group_cols).orderBy(*sort_cols))
            == 1
        )

    first_flags = {
        f"{key}_by_{level}": is_first(cols) for level, cols in ROLLUP_LEVELS.items()
    }
    counts = [count_if(name).alias(name) for name in first_flags]
    return df.withColumns(first_flags).groupBy(*_CELL_KEYS).agg(*counts, *agg_exprs)


def build_sales_rollup(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Cube sales by month and category, with distinct order and customer counts per `level`.

    Orders are joined to line items once and pre-aggregated before the cube. Cubing directly with
    two distinct counts would expand every line item into twelve rows.
    """
    order_cols = [_order_month(), "customer_id"]
    purchases = materialize(join_order_lines(orders, items, order_cols, ["category"]))
    sales = purchases.groupBy("order_id", *_CELL_KEYS, "quantity", "subtotal").agg(
        *(F.sum(name).alias(name) for name in ("headers", "completed_headers"))
    )
    buyers = (
        purchases.select("customer_id", *_CELL_KEYS)
        .dropna(subset="customer_id")
        .distinct()
    )
    cells = _aggregate_cells(sales, "order_id", *sales_totals()).unionByName(
        _aggregate_cells(buyers, "customer_id"), allowMissingColumns=True
    )
    level_index = grouping_id().cast("int")

    def count_distinct(key: str) -> Column:
        counts = array(*(F.sum(f"{key}_by_{level}") for level in ROLLUP_LEVELS))
        return coalesce(counts[level_index], lit(0))

    cube = cells.cube(*_CELL_KEYS).agg(
        lit(list(ROLLUP_LEVELS))[level_index].alias("level"),
        count_distinct("order_id").alias("total_orders"),
        count_distinct("customer_id").alias("customers"),
        *(
            F.sum(name).alias(name)
            for name in ("items_sold", "gross_revenue", "net_revenue")
        ),
    )
    return _fill_null_sales(cube).select("level", *cube.drop("level").columns)


def top_products(orders: DataFrame, items: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top products by net revenue for each month and category."""
    group_cols = ["order_month", "category"]
    sales = (
        join_order_lines(orders, items, [_order_month()], ["category", "product_id"])
        .groupBy(*group_cols, "product_id")
        .agg(count("*").alias("total_orders"), *sales_totals())
        .dropna(subset=[*group_cols, "product_id"])
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("net_revenue"), "product_id"
    )
    return (
        _fill_null_sales(sales)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= limit)
        .select(
            *group_cols,
            "position",
            "product_id",
            "total_orders",
            "items_sold",
            "net_revenue",
        )
    )


def revenue_velocity(daily_sales: DataFrame, start: date, end: date) -> DataFrame:
    """Return net revenue per category for every calendar day, with rolling totals and growth.

    `revenue_7d` is the trailing 7-day sum, `revenue_ytd` the running total since `start`, and
    `growth_7d` the week-over-week growth of `revenue_7d` (null unless the prior value is positive).
    """
    lookback_start = start - timedelta(days=13)
    day = to_date("order_day")
    revenue_entry = when(
        (day >= lookback_start) & (day < end), struct(day, "net_revenue")
    )
    net_revenue = total_or_zero(try_element_at("by_day", "date_day"))
    series = (
        daily_sales.filter(col("category").isNotNull())
        .groupBy("category")
        .agg(map_from_entries(collect_list(revenue_entry)).alias("by_day"))
        .select("category", "by_day", each_day(lookback_start, end))
        .select("date_day", "category", net_revenue.alias("net"))
    )
    window = Window.partitionBy("category").orderBy("date_day")
    in_date_range = col("date_day") >= start
    prior_week = lag("revenue_7d", 7).over(window)
    return (
        series.select(
            "date_day",
            "category",
            col("net").alias("net_revenue"),
            F.sum("net").over(window.rowsBetween(-6, 0)).alias("revenue_7d"),
            F.sum(when(in_date_range, col("net"))).over(window).alias("revenue_ytd"),
        )
        .withColumn(
            "growth_7d",
            when(prior_week > 0, safe_divide(col("revenue_7d"), prior_week) - 1),
        )
        .filter(in_date_range)
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Return each order's line count and its sum of unit price times quantity."""
    return items.groupBy("order_id").agg(
        count("*").alias("line_count"),
        total(col("unit_price") * col("quantity")).alias("line_total"),
    )


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compare each order's maximum header amount with its line total and assign a `verdict`."""
    has_id = col("order_id").isNotNull()
    headers = (
        orders.filter(has_id)
        .groupBy("order_id")
        .agg(F.max("total_amount").alias("header_total"), lit(True).alias("has_header"))
    )
    difference = (col("header_total") - total_or_zero("line_total")).cast(TOTAL_TYPE)
    match_status = (
        when(col("has_header").isNull(), "no_header")
        .when(col("line_count").isNull(), "no_lines")
        .when(difference.isNull(), "no_amount")
        .when(difference == 0, "match")
        .otherwise("mismatch")
    )
    return headers.join(order_totals(items.filter(has_id)), "order_id", "full").select(
        "order_id",
        coalesce("line_count", lit(0)).alias("line_count"),
        total_or_zero("line_total").alias("line_total"),
        "header_total",
        difference.alias("difference"),
        match_status.alias("verdict"),
    )


def revenue_bridge(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Reconcile customer mart revenue to sales mart revenue, step by step.

    The customer mart sums header amounts per customer row and the sales mart sums line subtotals
    per order row, so they agree only on clean data. The first and last `step` are the two totals.
    Each intermediate step is a data quality issue, with the `amount` it accounts for and the
    number of completed `order_rows` affected.
    """
    customer_counts = customers.groupBy("customer_id").agg(count("*").alias("accounts"))
    line_totals = items.groupBy("order_id").agg(total("subtotal").alias("line_total"))
    completed_orders = lookup_join(
        orders.filter(is_completed()), customer_counts, "customer_id"
    )
    match_count = coalesce("accounts", lit(0))
    header_total = col("total_amount")
    line_total = col("line_total")
    steps = {
        "customer_mart": header_total * match_count,
        "repeated_customer": when(match_count > 1, header_total * (1 - match_count)),
        "unknown_customer": when(match_count == 0, header_total),
        "no_lines": when(line_total.isNull(), -header_total),
        "no_header_amount": when(header_total.isNull(), line_total),
        "lines_differ": line_total - header_total,
        "sales_mart": line_total,
    }
    step_structs = [
        struct(
            lit(position).alias("position"),
            lit(step).alias("step"),
            count_if(amount != 0).alias("order_rows"),
            total(amount).alias("amount"),
        )
        for position, (step, amount) in enumerate(steps.items(), start=1)
    ]
    return aggregate_to_rows(
        lookup_join(completed_orders, line_totals, "order_id"), step_structs
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Return the approximate median and upper percentiles of order value per month and status.

    Each estimate is an observed amount. Only small sketches are shuffled, avoiding a full sort.
    """
    estimates = percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        orders.filter(col("total_amount").isNotNull())
        .groupBy(_order_month(), "status")
        .agg(count("*").alias("orders"), estimates.alias("estimates"))
        .withColumns({name: col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )
