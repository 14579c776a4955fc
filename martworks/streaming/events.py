"""Streaming jobs that treat each CDC event as a fact and land, store or count it exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from martworks.functions.money import total_if
from martworks.functions.parsing import parse_money, parse_timestamp
from martworks.functions.times import epoch_ms_to_hour
from martworks.models.changes import is_create, is_delete
from martworks.models.messages import DECODER_SETTINGS, decode_messages
from martworks.session import cached
from martworks.sources import Sources, no_rows
from martworks.sources.change_log import ChangeLog
from martworks.storage import KeyedLedger, Ledger, Warehouse
from martworks.streaming.runner import CATCH_UP, Pace, append_batch, run_stream

LANDED_EVENTS = "events.landed_events"
REJECTED_MESSAGES = "quarantine.rejected_messages"
ORDER_EVENTS = "events.order_events"
HOURLY_ACTIVITY = "live.hourly_order_activity"

_HOURLY_TOTALS_QUERY = """
    SELECT hour_start, sum(events) AS events, sum(creates) AS creates, sum(updates) AS updates,
        sum(deletes) AS deletes, sum(created_amount) AS created_amount
    FROM source
    GROUP BY hour_start
"""


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return the earliest message for each `event`, and one row for each `rejected` message."""
    is_valid = col("reason").isNull()
    record = struct(
        "message_id",
        when(is_valid, col("event")).alias("event"),
        when(~is_valid, struct(*messages.columns, "reason")).alias("rejected"),
    )
    dedup_keys = when(is_valid, col("event.event_id")), when(
        ~is_valid, col("message_id")
    )
    earliest = (
        decode_messages(messages).groupBy(*dedup_keys).agg(F.min(record).alias("first"))
    )
    return earliest.select("first.*")


def stream_change_messages_landing(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Validate the broker's JSON messages and land each event once, from its earliest message.

    Rejected messages are quarantined unchanged, with a `reason`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landed_events = KeyedLedger(warehouse, LANDED_EVENTS, "event_id")

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        is_valid = col("rejected").isNull()
        rejected = messages.filter(~is_valid).select("rejected.*")
        append_batch(warehouse, REJECTED_MESSAGES, rejected, batch_id)
        landed_events.change(
            messages.filter(is_valid).select("event.*", "message_id"), batch_id
        )
        landed_events.publish()

    job_name = "landed_events"
    source_name = "raw_cdc_messages"
    run_stream(
        warehouse,
        job_name,
        sources,
        source_name,
        process_batch,
        pace,
        _deduplicate_messages,
        DECODER_SETTINGS,
    )
    return landed_events.read()


def stream_change_log_ingest(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append each CDC event to a typed table exactly once, however late its duplicates arrive."""

    def parse_event_timestamp(events: DataFrame) -> DataFrame:
        return events.withColumn("event_timestamp", parse_timestamp("event_timestamp"))

    warehouse = Warehouse(spark, warehouse_dir)
    schema = parse_event_timestamp(no_rows(spark, "raw_cdc_events")).schema
    change_log = ChangeLog(warehouse, ORDER_EVENTS, schema)

    def process_batch(events: DataFrame, _: int) -> None:
        change_log.append(change_log.unseen(parse_event_timestamp(events)))
        change_log.publish()

    run_stream(
        warehouse, "order_events", sources, "raw_cdc_events", process_batch, pace
    )
    return change_log.read()


def stream_hourly_order_activity(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Count creates, updates and deletes per hour of event time, including late-arriving events."""
    warehouse = Warehouse(spark, warehouse_dir)
    hourly_deltas = Ledger(
        warehouse, "state.hourly_activity_deltas", merge=_HOURLY_TOTALS_QUERY
    )
    key_schema = no_rows(spark, "raw_cdc_events").select("event_id", "ts_ms").schema
    counted_events = ChangeLog(warehouse, "state.counted_events", key_schema)

    def publish() -> DataFrame:
        hourly_deltas.publish()
        return warehouse.publish_view(
            HOURLY_ACTIVITY, hourly_deltas.name, _HOURLY_TOTALS_QUERY
        )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        events = events.select("event_id", "ts_ms", "op", parse_money("total_amount"))
        with cached(counted_events.unseen(events)) as new_events:
            activity = new_events.groupBy(
                epoch_ms_to_hour(col("ts_ms")).alias("hour_start")
            ).agg(
                count("*").alias("events"),
                count_if(is_create()).alias("creates"),
                count_if(col("op") == "u").alias("updates"),
                count_if(is_delete()).alias("deletes"),
                total_if(is_create(), "total_amount").alias("created_amount"),
            )
            hourly_deltas.append(activity, batch_id)
            counted_events.append(new_events)
        publish()

    run_stream(
        warehouse,
        "hourly_order_activity",
        sources,
        "raw_cdc_events",
        process_batch,
        pace,
    )
    return publish()
