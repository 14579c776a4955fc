"""Jobs that read, restate and upsert into the month-partitioned order lake."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martworks.functions.parsing import parse_timestamp
from martworks.functions.times import timestamp_literal
from martworks.models.lake import audit_partitions
from martworks.models.staging import EXTERNAL_LAKE_ORDERS, LAKE_ORDERS
from martworks.operators.latest import get_latest_per_key
from martworks.plans.landing import file_orders, order_lake
from martworks.plans.staging import publish_lake_orders
from martworks.sources import Sources, read_source
from martworks.sources.batches import land_feed
from martworks.sources.lake import OrderLake, touched_months, undated
from martworks.storage import MissingTableError, Warehouse, files, materialized

log = logging.getLogger(__name__)

UNDATED_DELIVERIES = "quarantine.undated_deliveries"


def _get_or_create_lake(warehouse: Warehouse, sources: Sources) -> OrderLake:
    """Return the warehouse's lake, initializing it from the order extract if it does not exist."""
    lake = order_lake(warehouse)
    lake.recover()
    if not lake.exists():
        file_orders(warehouse, read_source(warehouse.spark, sources, "raw_orders"))
    return lake


def attach_external_lake(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Publish a read-only external lake as `staging.stg_external_orders`.

    `sources` is either the lake's path or a mapping with that path under `external_lake`.
    """
    source_name = EXTERNAL_LAKE_ORDERS.source
    path = sources.get(source_name) if isinstance(sources, Mapping) else sources
    if path is None or not files.exists(warehouse.spark, str(path)):
        raise MissingTableError(f"The source {source_name} is not at {path}")
    lake = OrderLake(warehouse.spark, str(path))
    return publish_lake_orders(warehouse, lake, EXTERNAL_LAKE_ORDERS)


def external_lake_audit(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Attach an external lake as read-only and audit each month partition.

    `sources` is the lake's path. Each result row counts a partition's rows and orders, rows that
    are undated or dated in another month, and orders that also appear in another partition.
    """
    return audit_partitions(
        attach_external_lake(Warehouse(spark, warehouse_dir), sources)
    )


def lake_month_scan(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    year: int = 2026,
    month: int = 10,
) -> DataFrame:
    """Read one month partition of the lake without scanning the others.

    An existing lake is only read. A missing one is first initialized from the order extract.
    """
    lake = _get_or_create_lake(Warehouse(spark, warehouse_dir), sources)
    return LAKE_ORDERS.stage(lake.read([(year, month)]))


def lake_month_restatement(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    start: date = date(2026, 9, 1),
    end: date = date(2026, 11, 1),
) -> DataFrame:
    """Restate the month partitions in [`start`, `end`) from each order's latest delivery.

    Partitions with restated orders are fully overwritten, and no other files are touched. A
    missing lake is first initialized from the order extract.
    """
    if start.day != 1 or end.day != 1:
        raise ValueError(
            "Months are replaced whole, so start and end must be first days of months"
        )
    warehouse = Warehouse(spark, warehouse_dir)
    lake = _get_or_create_lake(warehouse, sources)
    deliveries = read_source(spark, sources, "raw_order_deliveries").drop("channel")
    latest_orders = get_latest_per_key(deliveries, "order_id", ["delivered_at"])
    order_ts = parse_timestamp("order_date")
    in_range = (order_ts >= timestamp_literal(start)) & (
        order_ts < timestamp_literal(end)
    )
    with materialized(latest_orders.filter(in_range)) as restated_orders:
        log.info("Restating the lake months %s", touched_months(restated_orders))
        lake.write(restated_orders)
    return publish_lake_orders(warehouse)


def lake_order_upsert(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each new delivery into the lake by order ID, rewriting only affected partitions.

    An order whose month changes is removed from its old partition. Undated rows are quarantined.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lake = order_lake(warehouse)
    feed = land_feed(warehouse, sources, "raw_order_deliveries")
    last_processed = lake.recover()

    quarantine = warehouse.table(UNDATED_DELIVERIES)
    new_undated = undated(feed.read(*feed.times(last_processed)))
    all_undated = (
        new_undated.unionByName(quarantine.read())
        if quarantine.exists()
        else new_undated
    )
    warehouse.rebuild(UNDATED_DELIVERIES, all_undated.distinct())
    for delivered_at, delivery in feed.pending(last_processed):
        lake.upsert(
            delivery.drop("channel", "delivered_at").distinct(),
            delivered_at.isoformat(),
        )
    return publish_lake_orders(warehouse)
