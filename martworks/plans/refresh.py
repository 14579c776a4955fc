"""Scheduler-agnostic warehouse refresh: ingest new deliveries, transform them and log the run."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from martworks.functions.money import total
from martworks.functions.times import timestamp_literal
from martworks.models.marts import PreaggregatedLines, aggregate_lines
from martworks.models.staging import CUSTOMERS, ORDER_ITEMS, ORDERS
from martworks.operators.incremental import load_increment
from martworks.operators.latest import get_latest_per_key
from martworks.operators.merge import upsert
from martworks.plans.history import CUSTOMERS_SNAPSHOT, snapshot_customers
from martworks.plans.incremental import ORDERS_INCREMENTAL, order_table, publish_orders
from martworks.plans.marts import (
    DIM_CUSTOMERS,
    FCT_DAILY_SALES,
    build_mart_relations,
    write_marts,
)
from martworks.session import run_concurrently
from martworks.sources import Sources
from martworks.sources.batches import NO_DELIVERY_TIME, Feed, land_feed
from martworks.storage import Table, Warehouse, materialized
from martworks.storage.table import NULL_PARTITION

RUN_LOG = "audit.refresh_runs"
LAST_STARTED_RUN = "state.refresh_started"
INGESTED_ORDERS = "ingested.orders"
INGESTED_CUSTOMERS = "ingested.customers"


def _ingest_orders(
    warehouse: Warehouse, sources: Sources, run_at: datetime
) -> DataFrame:
    """Upsert the latest version of each order as of `run_at`, reading only new deliveries."""
    table = order_table(warehouse, INGESTED_ORDERS)
    feed = land_feed(warehouse, sources, "raw_order_deliveries")
    new_deliveries = ORDERS.stage(
        feed.read(*feed.times(table.progress(), run_at)), "delivered_at"
    )
    batch = get_latest_per_key(new_deliveries, "order_id", ["delivered_at"]).drop(
        "delivered_at"
    )
    upsert(table, batch, "order_id", progress=run_at.isoformat())
    return table.read()


def _ingest_customers(
    warehouse: Warehouse, sources: Sources, run_at: datetime
) -> DataFrame:
    """Load the latest customer extract as of `run_at`, unless it is already loaded."""
    table = warehouse.table(INGESTED_CUSTOMERS)
    feed = land_feed(warehouse, sources, "raw_customer_extracts")
    latest_ts = max(feed.times(until=run_at), default=NO_DELIVERY_TIME)
    if table.progress() != latest_ts.isoformat():
        table.write(
            CUSTOMERS.stage(feed.read(latest_ts)).distinct(),
            progress=latest_ts.isoformat(),
        )
    return table.read()


def _filter_orders_by_watermark(source: Table, target: Table) -> DataFrame:
    """Read source orders from the target's watermark month onward, or all on the initial load."""
    if not target.exists():
        return source.read()
    watermark_month = max(set(target.partitions()) - {NULL_PARTITION}, default="")
    source_months = set(source.partitions()) - {NULL_PARTITION}
    return source.read([month for month in source_months if month >= watermark_month])


def _log_run(warehouse: Warehouse, run_at: datetime, orders: DataFrame) -> None:
    # The mart has one row per input customer row, so one scan gives both the count and the spend.
    customers = warehouse.read(DIM_CUSTOMERS)
    metrics = {
        "source_orders": orders.agg(count("*")),
        "customers": customers.agg(count("*")),
        "incremental_orders": warehouse.read(ORDERS_INCREMENTAL).agg(count("*")),
        "customer_spend": customers.agg(total("lifetime_spend")),
        "net_revenue": warehouse.read(FCT_DAILY_SALES).agg(total("net_revenue")),
    }
    num_entries = 0 if run_at == NO_DELIVERY_TIME else 1
    entry = warehouse.spark.range(0, num_entries, numPartitions=1).select(
        timestamp_literal(run_at).alias("run_at"),
        *(metric.scalar().alias(name) for name, metric in metrics.items()),
    )
    log = warehouse.table(RUN_LOG, sort_by=["run_at"])
    log.write(
        log.read().unionByName(entry) if log.exists() else entry,
        progress=run_at.isoformat(),
    )


@contextmanager
def _share_line_aggregates(
    warehouse: Warehouse, sources: Sources, feed: Feed, runs: int
) -> Iterator[Callable[[], PreaggregatedLines] | None]:
    """Pre-aggregate and bucket the line items once for reuse across runs.

    Yields a function that returns the aggregates, or None if there are fewer than two runs. Only
    aggregates for ingested and landed orders are stored. Each run calls the function after
    ingestion: if a delivery has landed in the meantime, it returns the aggregates for all orders.
    """
    if runs < 2:
        yield None
        return
    ingested_table = warehouse.table(INGESTED_ORDERS)
    feed_version = feed.table.version()
    order_ids = feed.read(*feed.times(ingested_table.progress())).select("order_id")
    if ingested_table.exists():
        order_ids = order_ids.unionByName(ingested_table.read().select("order_id"))
    totals_df = aggregate_lines(
        ORDER_ITEMS.read(warehouse.spark, sources), ["category"]
    )
    with materialized(order_ids.distinct()) as known_ids:
        # Join and bucketing share one shuffle. Each task holds only its bucket's distinct IDs.
        matched_df = totals_df.join(
            known_ids.hint("shuffle_hash"), "order_id", "left_semi"
        )
        with warehouse.bucketed(matched_df, "order_id") as bucketed_df:
            yield lambda: PreaggregatedLines(
                bucketed_df if feed.table.version() == feed_version else totals_df
            )


def refresh_warehouse(
    warehouse: Warehouse,
    sources: Sources,
    run_at: datetime,
    get_line_aggregates: Callable[[], PreaggregatedLines] | None = None,
    back_to_back: bool = False,
) -> None:
    """Refresh the warehouse as of `run_at`, unless that run or a later one is already logged.

    Every step is idempotent and the run log is written last, so an interrupted run is safe to
    retry. Without `get_line_aggregates`, line items are read from the sources. `back_to_back` means
    no other job has written since the last run, so only a new extract can change customer history.
    """
    last_logged = warehouse.table(RUN_LOG).progress()
    if last_logged and last_logged >= run_at.isoformat():
        return
    warehouse.table(LAST_STARTED_RUN).record(run_at.isoformat())
    spark = warehouse.spark
    customers_table = warehouse.table(INGESTED_CUSTOMERS)
    previous_extract_ts = customers_table.progress()
    orders, customers = run_concurrently(
        spark,
        partial(_ingest_orders, warehouse, sources, run_at),
        partial(_ingest_customers, warehouse, sources, run_at),
    )

    def load_incremental_orders() -> None:
        target = order_table(warehouse, ORDERS_INCREMENTAL)
        candidate_orders = _filter_orders_by_watermark(
            warehouse.table(INGESTED_ORDERS), target
        )
        load_increment(target, candidate_orders, "order_id", "order_date")
        publish_orders(warehouse, ORDERS_INCREMENTAL)

    def update_customer_history() -> None:
        if back_to_back and customers_table.progress() == previous_extract_ts:
            warehouse.table(CUSTOMERS_SNAPSHOT).record(run_at.isoformat())
        else:
            snapshot_customers(warehouse, customers, run_at)
        warehouse.publish_table(CUSTOMERS_SNAPSHOT)

    def rebuild_marts() -> None:
        items = (
            get_line_aggregates()
            if get_line_aggregates
            else ORDER_ITEMS.read(spark, sources)
        )
        staged_dfs = {
            "stg_customers": customers,
            "stg_orders": orders,
            "stg_order_items": items,
        }
        write_marts(warehouse, build_mart_relations(staged_dfs))

    run_concurrently(
        spark, load_incremental_orders, update_customer_history, rebuild_marts
    )
    _log_run(warehouse, run_at, orders)


def scheduled_warehouse_refresh(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Refresh the warehouse as of `run_at`, or backfill one run per delivery; return the run log.

    Each run ingests new data, updates the incremental order table and the customer history, and
    rebuilds the customer and sales marts. Runs are not gated on data quality checks. An earlier
    run that was started but not logged is completed first. All runs in a backfill see the line
    items as of the start of the backfill.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if last_started := warehouse.table(LAST_STARTED_RUN).progress():
        refresh_warehouse(warehouse, sources, datetime.fromisoformat(last_started))
    if run_at is not None:
        refresh_warehouse(warehouse, sources, run_at)
    else:
        last_logged = warehouse.table(RUN_LOG).progress()
        feed = land_feed(warehouse, sources, "raw_order_deliveries")
        with _share_line_aggregates(
            warehouse, sources, feed, len(feed.times(last_logged))
        ) as get_line_aggregates:
            for i, (delivered_at, _) in enumerate(feed.pending(last_logged)):
                refresh_warehouse(
                    warehouse,
                    sources,
                    delivered_at,
                    get_line_aggregates,
                    back_to_back=i > 0,
                )
    return warehouse.publish_table(RUN_LOG)
