"""Streaming jobs that track each order's latest CDC event and the aggregates derived from it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from martworks.functions.money import total_or_zero, sum_cents
from martworks.functions.parsing import parse_money
from martworks.models import marts
from martworks.models.changes import current_state, is_delete
from martworks.models.staging import STG_ORDER_ITEMS_CENTS, ORDERS
from martworks.operators.joins import filter_by_batch_keys
from martworks.operators.ranges import KeyRanges
from martworks.sources import Sources
from martworks.storage import KeyedLedger, Ledger, Table, Warehouse
from martworks.streaming.runner import CATCH_UP, Pace, add_to_totals, run_stream
from martworks.streaming.transitions import order_transitions

ORDERS_CURRENT = "live.orders_current"
STATUS_TOTALS = "live.status_totals"
LIVE_SALES = "live.live_daily_sales"

_SALES_KEYS = ("order_day", "category")

# Possible effects of an order's latest event on its rows in the initial extract.
_AS_EXTRACTED, _COMPLETED, _NOT_COMPLETED, _DELETED = range(4)

# Sales mart deltas are additive, as are the counts of non-null terms in each sum.
_SUMMED_DELTAS_QUERY = """
    SELECT order_day, category, sum(total_orders) AS total_orders,
        sum(items_sold) AS items_sold, sum(items_sold_terms) AS items_sold_terms,
        sum(gross_revenue) AS gross_revenue, sum(gross_revenue_terms) AS gross_revenue_terms,
        sum(net_revenue) AS net_revenue, sum(net_revenue_terms) AS net_revenue_terms
    FROM source
    GROUP BY order_day, category
"""

# Build the sales mart from its deltas. A sum is null once it has no non-null terms left.
_LIVE_SALES_QUERY = f"""
    SELECT order_day, category, total_orders,
        if(items_sold_terms > 0, items_sold, NULL) AS items_sold,
        if(gross_revenue_terms > 0, gross_revenue, NULL) AS gross_revenue,
        if(net_revenue_terms > 0, net_revenue, NULL) AS net_revenue
    FROM ({_SUMMED_DELTAS_QUERY})
    WHERE total_orders > 0
"""


def stream_cdc_current(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain each order's current state. A late-arriving event never overwrites a newer one."""
    warehouse = Warehouse(spark, warehouse_dir)
    orders = KeyedLedger(warehouse, ORDERS_CURRENT, "order_id")

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        orders.change(updates, batch_id)
        orders.publish()

    run_stream(
        warehouse,
        "orders_current",
        sources,
        "raw_cdc_events",
        upsert_batch,
        pace,
        current_state,
    )
    return orders.read()


def _select_transition_side(transitions: DataFrame, side: str) -> DataFrame:
    """Select the `old` or `new` events from the output of `order_transitions`."""
    return transitions.filter(col(side).isNotNull()).select("order_id", f"{side}.*")


def stream_status_totals(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally maintain the order count and amount per status as orders change."""
    warehouse = Warehouse(spark, warehouse_dir)
    totals = warehouse.table(STATUS_TOTALS)
    latest_events = KeyedLedger(warehouse, "state.status_totals_events", "order_id")

    def to_deltas(events: DataFrame, sign: int) -> DataFrame:
        return events.filter(~is_delete()).select(
            col("status").alias("current_status"),
            lit(sign).cast("bigint").alias("orders"),
            total_or_zero(col("amount") * sign).alias("amount"),
        )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        parsed = events.withColumn("amount", total_or_zero(parse_money("total_amount")))
        with order_transitions(
            latest_events, parsed, batch_id, "op", "status", "amount"
        ) as transitions:
            deltas = to_deltas(
                _select_transition_side(transitions, "new"), 1
            ).unionByName(to_deltas(_select_transition_side(transitions, "old"), -1))
            add_to_totals(totals, deltas, ["current_status"], batch_id)
        warehouse.publish_table(STATUS_TOTALS)

    run_stream(
        warehouse, "status_totals", sources, "raw_cdc_events", process_batch, pace
    )
    return totals.read()


def _get_sales_effects(transitions: DataFrame) -> DataFrame:
    """Map `old` and `new` events to their sales effects, keeping transitions where they differ."""

    def get_effect(side: str) -> Column:
        return (
            when(col(f"{side}.op").isNull(), _AS_EXTRACTED)
            .when(is_delete(f"{side}.op"), _DELETED)
            .when(marts.is_completed(f"{side}.status"), _COMPLETED)
            .otherwise(_NOT_COMPLETED)
            .alias(side)
        )

    return transitions.select("order_id", get_effect("old"), get_effect("new")).filter(
        "old != new"
    )


def _compute_sales_deltas(lines: DataFrame) -> DataFrame:
    """Compute sales deltas for extracted lines given their `effect`; a `sign` of -1 retracts them.

    Lines with the same header counts and null pattern are pre-aggregated, so the decimal
    multiplications in `sales_terms` run once per group.
    """
    effect = col("effect")
    sign = col("sign")
    order_count = col("orders")
    completed_headers = (
        when(effect == _AS_EXTRACTED, col("completed_headers"))
        .when(effect == _COMPLETED, col("headers"))
        .otherwise(0)
    )
    null_flags = isnull("quantity"), isnull("cents")
    aggregated = (
        lines.filter(effect != _DELETED)
        .groupBy(
            *_SALES_KEYS,
            sign,
            "headers",
            completed_headers.alias("completed_headers"),
            *null_flags,
        )
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("quantity"),
            sum_cents("cents").alias("subtotal"),
        )
    )
    measures = {"total_orders": order_count}
    for name, term in marts.sales_terms().items():
        measures |= {
            name: term,
            f"{name}_terms": term.isNotNull().cast("bigint") * order_count,
        }
    return aggregated.select(
        *_SALES_KEYS, *((measures[name] * sign).alias(name) for name in measures)
    )


def _read_stored_lines(table: Table) -> DataFrame:
    """Read the extracted lines, deriving `cents` from the decimal `subtotal` in older warehouses."""
    lines = table.read()
    return (
        lines
        if "cents" in lines.columns
        else lines.withColumn("cents", col("subtotal") * 100)
    )


def stream_live_daily_sales(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally maintain the sales mart as CDC events update or delete the extracted orders.

    Orders are joined to their lines and aggregated once, on the first run. After that, a changed
    order's old contribution is retracted and its new one added, so no other order is reprocessed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lines_table = warehouse.table(
        "state.live_sales_lines", sort_by=["order_id"], arranged=True
    )
    sales_deltas = Ledger(
        warehouse, "state.live_sales_deltas", merge=_SUMMED_DELTAS_QUERY
    )
    latest_events = KeyedLedger(warehouse, "state.live_sales_events", "order_id")

    def append_deltas(deltas: DataFrame, run_id: int | str) -> None:
        sums = (F.sum(name).alias(name) for name in deltas.drop(*_SALES_KEYS).columns)
        sales_deltas.append(deltas.groupBy(*_SALES_KEYS).agg(*sums), run_id)

    def publish() -> DataFrame:
        sales_deltas.publish()
        return warehouse.publish_view(LIVE_SALES, sales_deltas.name, _LIVE_SALES_QUERY)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        with order_transitions(
            latest_events, events, batch_id, "op", "status"
        ) as transitions:
            affected_lines = filter_by_batch_keys(
                _read_stored_lines(lines_table),
                _get_sales_effects(transitions),
                "order_id",
                "old",
                "new",
            )
            signed_lines = affected_lines.selectExpr(
                "*", "stack(2, old, -1, new, 1) AS (effect, sign)"
            )
            append_deltas(_compute_sales_deltas(signed_lines), batch_id)
        publish()

    if not sales_deltas.table.exists():
        orders = ORDERS.read(spark, sources)
        items = STG_ORDER_ITEMS_CENTS.read(spark, sources)
        joined = marts.daily_order_lines(
            orders, items, KeyRanges.even("order_id", orders, items)
        )
        lines_table.write(joined.withColumnRenamed("subtotal", "cents"))
        initial_lines = lines_table.read().withColumns(
            {"effect": lit(_AS_EXTRACTED), "sign": lit(1)}
        )
        append_deltas(_compute_sales_deltas(initial_lines), "extract")
    run_stream(
        warehouse, "live_daily_sales", sources, "raw_cdc_events", process_batch, pace
    )
    return publish()
