"""Batch jobs that publish, merge, replay, compact and audit the order CDC log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martworks.models import changes
from martworks.models.staging import ORDERS
from martworks.operators.joins import filter_by_batch_keys
from martworks.operators.merge import replacing_changes
from martworks.plans.incremental import order_table, publish_orders
from martworks.sources import SCHEMAS, Sources, read_source
from martworks.sources.batches import land_feed
from martworks.sources.change_log import ChangeLog
from martworks.storage import Warehouse, materialized

PUBLISHED_EVENTS = "events.published_events"
COMPACTED_LOG = "events.compacted_log"
MERGED_ORDERS = "marts.merged_orders"


def _read_cdc_events(spark: SparkSession, sources: Sources) -> DataFrame:
    return read_source(spark, sources, "raw_cdc_events")


def change_log_publish(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive create and update events from each new order delivery and append them to a CDC log."""
    warehouse = Warehouse(spark, warehouse_dir)
    change_log = ChangeLog(warehouse, PUBLISHED_EVENTS, SCHEMAS["raw_cdc_events"])
    progress_table = warehouse.table("state.published_deliveries")
    feed = land_feed(warehouse, sources, "raw_order_deliveries")
    for delivered_at, delivery in feed.pending(progress_table.progress()):
        with materialized(changes.normalize_delivery(delivery)) as orders:
            change_log.append(changes.derive_delivery_events(orders, change_log.read()))
        progress_table.record(delivered_at.isoformat())
    return change_log.publish()


def cdc_merge_into_orders(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge CDC creates, updates and deletes into the stored order table.

    The table is initialized from the order extract. Only the latest event per order is applied,
    and it replaces all rows for that order. Only affected month partitions are rewritten. The
    extract's dates are stored separately, so merging the log incrementally gives the same result
    as merging it in one batch.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    target = order_table(warehouse, MERGED_ORDERS)
    extract_dates_table = warehouse.table(
        "state.extracted_orders", sort_by=["order_id"]
    )
    if not target.exists():
        initial_load = target.prepare(
            ORDERS.read(spark, sources).withColumn("origin", lit("extract"))
        )
        extract_dates_table.write(changes.get_extract_dates(initial_load.read()))
        initial_load.commit()

    with materialized(
        changes.summarize_event_log(_read_cdc_events(spark, sources))
    ) as log_summary:
        extract_dates = filter_by_batch_keys(
            extract_dates_table.read(), log_summary, "order_id"
        )
        with (
            materialized(
                changes.build_orders_from_log(log_summary, extract_dates)
            ) as upserts,
            replacing_changes(
                target.read(), log_summary.select("order_id"), upserts
            ) as merge,
        ):
            if not merge.keys.isEmpty():
                merge.prepare(target).commit()
    return publish_orders(warehouse, MERGED_ORDERS)


def cdc_state_as_of(
    spark: SparkSession,
    sources: Sources,
    moment: datetime | None = datetime(2026, 10, 15),
) -> DataFrame:
    """Return the orders that existed as of `moment`. Pass None to replay the entire log."""
    return changes.get_state_as_of(_read_cdc_events(spark, sources), moment)


def cdc_log_compaction(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    cut_off: datetime = datetime(2026, 10, 15),
) -> DataFrame:
    """Write a copy of the log with events before `cut_off` compacted to the latest per order."""
    compacted_events = changes.compact_events(_read_cdc_events(spark, sources), cut_off)
    return Warehouse(spark, warehouse_dir).rebuild(COMPACTED_LOG, compacted_events)


def cdc_status_history(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the time intervals that each order spent in each status."""
    return changes.build_status_history(_read_cdc_events(spark, sources))


def cdc_status_transitions(spark: SparkSession, sources: Sources) -> DataFrame:
    """Summarize the order lifecycle funnel: the frequency and duration of status transitions."""
    return changes.summarize_status_transitions(_read_cdc_events(spark, sources))


def cdc_log_audit(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find orders with duplicate events, tied timestamps, no create, or events after a delete."""
    return changes.audit_event_log(_read_cdc_events(spark, sources))


def cdc_extract_reconciliation(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find orders that differ between the CDC log and the order extract."""
    return changes.find_extract_mismatches(
        _read_cdc_events(spark, sources), ORDERS.read(spark, sources)
    )
