"""Query the order change data capture (CDC) log and derive change events from order exports.

Events are delivered at least once and may arrive out of order. Each holds the full after-image of
the order. Events are ordered by `ts_ms`, then `event_id`, not by the `event_timestamp` string.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    md5,
    struct,
    try_add,
    when,
)

from martworks.functions.parsing import parse_money, parse_timestamp
from martworks.functions.times import epoch_ms, format_iso_timestamp, to_epoch_ms
from martworks.models.quality import FINAL_STATUSES
from martworks.models.staging import CURRENT_ORDER_STATE
from martworks.operators.joins import lookup_join, filter_by_batch_keys
from martworks.operators.latest import get_latest_per_key
from martworks.operators.windows import (
    ROWS_PER_TASK,
    BlockedWindow,
    apply_ordered_window,
)

EVENT_ORDER = ("ts_ms", "event_id")
ORDER_VALUE_COLUMNS = ("customer_id", "status", "total_amount")
_STATE_COLUMNS = (*EVENT_ORDER, "op", *ORDER_VALUE_COLUMNS, "event_timestamp")

# SQL equivalent of `current_state`, used by the staging view.
CURRENT_STATE_QUERY = CURRENT_ORDER_STATE.query(
    f"(SELECT order_id, inline(array(max(struct({', '.join(_STATE_COLUMNS)})))) "
    "FROM source GROUP BY order_id)"
)


def is_create() -> Column:
    """Return whether an event creates its order."""
    return col("op") == "c"


def is_delete(op_col: str = "op") -> Column:
    """Return whether an event deletes its order."""
    return col(op_col) == "d"


def is_closing_event() -> Column:
    """Return whether an event is a delete or has a final status."""
    return is_delete() | col("status").isin(*FINAL_STATUSES)


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return each order's latest event, keeping deletes as tombstones to supersede older events."""
    return get_latest_per_key(
        events.select("order_id", *_STATE_COLUMNS), "order_id", EVENT_ORDER
    )


def current_state(events: DataFrame) -> DataFrame:
    """Return each order's latest state. Deleted orders are kept with `last_operation` = 'd'."""
    return CURRENT_ORDER_STATE.stage(get_latest_events(events))


def get_state_as_of(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return a snapshot of non-deleted orders at `as_of`, or at the end of the log if omitted."""
    if as_of is not None:
        events = events.filter(col("ts_ms") <= to_epoch_ms(as_of))
    return current_state(events).filter(col("last_operation") != "d")


def compact_events(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep each order's latest event before `cutoff` and all distinct events at or after it."""
    is_before_cutoff = col("ts_ms") < to_epoch_ms(cutoff)
    compacted = get_latest_per_key(
        events.filter(is_before_cutoff), "order_id", EVENT_ORDER
    )
    return events.filter(~is_before_cutoff).distinct().unionByName(compacted)


def build_status_history(
    events: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Build the SCD Type 2 order status history. A delete closes a version without opening one."""

    def find_status_changes(window: BlockedWindow, df: DataFrame) -> DataFrame:
        df = window.with_previous(df, "status", "deleted")
        changes = df.filter(~col("previous").eqNullSafe(struct("status", "deleted")))
        changes = window.with_running_totals(
            changes, version=(~col("deleted")).cast("int")
        )
        return window.with_next(changes, "ts_ms", "deleted")

    statuses = events.select(
        "order_id", *EVENT_ORDER, "status", is_delete().alias("deleted")
    )
    return (
        apply_ordered_window(
            statuses, "order_id", EVENT_ORDER, find_status_changes, rows_per_task
        )
        .filter(~col("deleted"))
        .select(
            "order_id",
            col("version").cast("int"),
            "status",
            col("ts_ms").alias("valid_from_ms"),
            col("next.ts_ms").alias("valid_to_ms"),
            coalesce("next.deleted", lit(False)).alias("ended_by_delete"),
        )
    )


def summarize_status_transitions(
    events: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Aggregate counts and durations per state transition. Deletes map to the `deleted` state."""

    def with_previous_state(window: BlockedWindow, df: DataFrame) -> DataFrame:
        return window.with_previous(df, "state", "ts_ms")

    state = when(is_delete(), "deleted").otherwise(col("status"))
    states = events.select("order_id", *EVENT_ORDER, state.alias("state"))
    duration = col("ts_ms") - col("previous.ts_ms")
    return (
        apply_ordered_window(
            states, "order_id", EVENT_ORDER, with_previous_state, rows_per_task
        )
        .filter(col("previous").isNotNull())
        .groupBy(
            col("previous.state").alias("from_state"), col("state").alias("to_state")
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("orders"),
            avg(duration).alias("avg_ms"),
            F.max(duration).alias("max_ms"),
        )
    )


def find_sla_breaches(events: DataFrame, now_ms: int | None, sla_ms: int) -> DataFrame:
    """Return orders exceeding `sla_ms` from creation to close, or to `now_ms` if still open."""
    created = (
        events.filter(is_create())
        .groupBy("order_id")
        .agg(F.min("ts_ms").alias("created_ms"))
    )
    closes_order = is_closing_event() & (col("ts_ms") >= col("created_ms"))
    return (
        lookup_join(events, created, "order_id", "inner")
        .groupBy("order_id", "created_ms")
        .agg(F.min(when(closes_order, col("ts_ms"))).alias("settled_ms"))
        .filter(
            coalesce("settled_ms", lit(now_ms)) > try_add("created_ms", lit(sla_ms))
        )
    )


def audit_event_log(events: DataFrame) -> DataFrame:
    """Return orders with duplicate, tied or post-delete events, or without exactly one create."""
    deletes = (
        events.filter(is_delete())
        .groupBy("order_id")
        .agg(F.min("ts_ms").alias("deleted_ms"))
    )
    counts_by_timestamp = (
        events.groupBy("order_id", *EVENT_ORDER, "op")
        .agg(count("*").alias("copies"))
        .groupBy("order_id", "ts_ms")
        .agg(
            count("*").alias("n"),
            F.sum(col("copies") - 1).alias("redelivered"),
            count_if(is_create()).alias("creates"),
        )
    )

    def count_events_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    return (
        lookup_join(counts_by_timestamp, deletes, "order_id")
        .groupBy("order_id")
        .agg(
            F.sum("n").alias("events"),
            F.sum("redelivered").alias("redelivered"),
            F.sum("creates").alias("creates"),
            count_events_if(col("n") > 1).alias("tied_events"),
            count_events_if(col("ts_ms") > col("deleted_ms")).alias("after_delete"),
        )
        .filter(
            "creates <> 1 OR redelivered > 0 OR tied_events > 0 OR after_delete > 0"
        )
    )


def find_extract_mismatches(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile the latest events with the staged extract; return mismatches with a `verdict`."""
    latest_events = get_latest_per_key(
        events.select("order_id", *EVENT_ORDER, "op", *ORDER_VALUE_COLUMNS),
        "order_id",
        EVENT_ORDER,
    ).withColumn("total_amount", parse_money("total_amount"))
    versions = orders.groupBy("order_id", *ORDER_VALUE_COLUMNS).count()
    extracted = versions.select(
        "order_id", struct(*ORDER_VALUE_COLUMNS).alias("extracted"), "count"
    )
    # Use an inner join: Spark cannot split a skewed key on the nullable side of an outer join.
    matched = (
        lookup_join(extracted, latest_events, "order_id", "inner")
        .groupBy("order_id")
        .agg(
            F.sum("count").alias("extract_rows"),
            bool_or(col("extracted") == struct(*ORDER_VALUE_COLUMNS)).alias("agrees"),
        )
    )
    is_in_extract = col("extract_rows").isNotNull()
    verdict = (
        when(is_delete(), when(is_in_extract, "deleted_but_present"))
        .when(~is_in_extract, "missing_in_extract")
        .when(~col("agrees"), "differs")
    )
    return (
        latest_events.join(matched, "order_id", "left")
        .select(
            "order_id",
            verdict.alias("verdict"),
            col("status").alias("log_status"),
            col("total_amount").alias("log_amount"),
            coalesce("extract_rows", lit(0)).alias("extract_rows"),
        )
        .filter(col("verdict").isNotNull())
    )


def summarize_event_log(events: DataFrame) -> DataFrame:
    """Return each order's `latest` event and earliest event timestamp (`first_logged`)."""
    return events.groupBy("order_id").agg(
        F.max(struct(*EVENT_ORDER, "op", *ORDER_VALUE_COLUMNS)).alias("latest"),
        F.min(parse_timestamp("event_timestamp")).alias("first_logged"),
    )


def get_extract_dates(orders: DataFrame) -> DataFrame:
    """Return each order's earliest date in the staged extract as `extract_date`."""
    return orders.groupBy("order_id").agg(F.min("order_date").alias("extract_date"))


def build_orders_from_log(
    log_summary: DataFrame, extract_dates: DataFrame
) -> DataFrame:
    """Build order table rows from `summarize_event_log` output, excluding deleted orders.

    Events do not include the order date, so it comes from `get_extract_dates`, falling back to the
    order's first event timestamp. `origin` marks each order as `updated` or `inserted`.
    """
    return (
        log_summary.select("order_id", "first_logged", "latest.*")
        .filter(~is_delete())
        .join(extract_dates.withColumn("origin", lit("updated")), "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            coalesce("extract_date", "first_logged").alias("order_date"),
            "status",
            parse_money("total_amount"),
            coalesce("origin", lit("inserted")).alias("origin"),
        )
    )


def to_change_events(
    changes: DataFrame, entity: str, key_col: str, time_col: str
) -> DataFrame:
    """Wrap changed rows, which must have an `op` column, in the event envelope.

    The event ID is derived from the row's key and timestamp, so reruns produce identical events.
    """
    event_key = col(key_col).cast("string")
    iso_timestamp = format_iso_timestamp(col(time_col))
    return changes.select(
        md5(concat_ws("/", lit(entity), event_key, iso_timestamp)).alias("event_id"),
        lit(entity).alias("entity"),
        "op",
        event_key.alias("event_key"),
        *changes.drop("op", time_col).columns,
        iso_timestamp.alias("event_timestamp"),
        epoch_ms(col(time_col)).alias("ts_ms"),
    )


def normalize_delivery(delivery: DataFrame) -> DataFrame:
    """Convert the orders in one raw export to the event value types and drop exact duplicates."""
    amount = parse_money("total_amount").cast("double").alias("total_amount")
    return delivery.select(
        "order_id", "customer_id", "status", amount, "delivered_at"
    ).distinct()


def derive_delivery_events(orders: DataFrame, event_log: DataFrame) -> DataFrame:
    """Derive new change events from the `normalize_delivery` output of one export.

    Orders missing from the log produce a create. Orders that differ from their latest event
    produce an update only if the export is newer, so republishing any export is idempotent.
    """
    values = struct(*ORDER_VALUE_COLUMNS)
    published = (
        filter_by_batch_keys(event_log, orders, "order_id")
        .groupBy("order_id")
        .agg(F.max(struct("event_timestamp", values.alias("values"))).alias("last"))
    )
    is_newer = format_iso_timestamp(col("delivered_at")) > col("last.event_timestamp")
    op = when(col("last").isNull(), "c").when(
        is_newer & (values != col("last.values")), "u"
    )
    changes = orders.join(published, "order_id", "left").select(
        *orders.columns, op.alias("op")
    )
    return to_change_events(
        changes.filter(col("op").isNotNull()), "orders", "order_id", "delivered_at"
    )
