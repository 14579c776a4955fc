"""SLA breach alerts for orders that are not closed in time, based on event time only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martworks.functions.times import MINUTE_MS
from martworks.models.changes import is_create, is_closing_event, find_sla_breaches
from martworks.operators.joins import filter_by_batch_keys
from martworks.sources import Sources
from martworks.storage import KeyedLedger, Ledger, Warehouse, materialized
from martworks.streaming.runner import CATCH_UP, Pace, run_stream

UNSETTLED_ORDERS = "live.unsettled_orders"


def stream_unsettled_orders(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
    minutes: int = 60,
) -> DataFrame:
    """Raise, update and retract alerts for orders not closed within `minutes` of their creation.

    The clock is the maximum event time seen so far and is stored with the alerts. Each batch
    re-evaluates only its own orders and those whose deadline the clock has just passed. A late
    create event can make any earlier closing event relevant, so an order's milestone history is
    unbounded. It is therefore kept in a sorted table rather than as one value in the state store.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sla_ms = minutes * MINUTE_MS
    alerts = KeyedLedger(warehouse, UNSETTLED_ORDERS, "order_id")
    milestones = Ledger(warehouse, "state.order_milestones", ["order_id"])
    creates = Ledger(warehouse, "state.order_creates", ["ts_ms"])

    def reevaluate_orders(
        new_milestones: DataFrame, prev_clock_ms: int, progress: dict
    ) -> None:
        newly_due = col("ts_ms").between(
            prev_clock_ms - sla_ms, progress["clock_ms"] - sla_ms - 1
        )
        affected_ids = new_milestones.select("order_id").union(
            creates.read().filter(newly_due).select("order_id")
        )
        with materialized(affected_ids.distinct()) as order_ids:
            history = filter_by_batch_keys(milestones.read(), order_ids, "order_id")
            open_alerts = alerts.outcome(
                filter_by_batch_keys(alerts.changes.read(), order_ids, "order_id")
            )
            with materialized(
                find_sla_breaches(history, progress["clock_ms"], sla_ms)
            ) as breaches:
                alerts.change(
                    breaches,
                    progress,
                    removed=open_alerts.join(breaches, "order_id", "left_anti"),
                )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        new_milestones = events.select("order_id", "ts_ms", "op", "status")
        new_milestones = new_milestones.filter(is_create() | is_closing_event())
        milestones.append(new_milestones, batch_id)
        creates.append(
            new_milestones.filter(is_create()).select("ts_ms", "order_id"), batch_id
        )
        prev_clock_ms = (alerts.changes.table.progress() or {}).get("clock_ms")
        batch_max_ms = events.agg(F.max("ts_ms")).first()[0]
        if prev_clock_ms is None:
            progress = {"batch": batch_id, "clock_ms": batch_max_ms}
            alerts.change(
                find_sla_breaches(new_milestones, batch_max_ms, sla_ms), progress
            )
        elif batch_max_ms is not None:
            reevaluate_orders(
                new_milestones,
                prev_clock_ms,
                {"batch": batch_id, "clock_ms": max(prev_clock_ms, batch_max_ms)},
            )
        alerts.publish()

    run_stream(
        warehouse, "unsettled_orders", sources, "raw_cdc_events", process_batch, pace
    )
    return alerts.read()
