"""Track each order's latest event in a stream, together with the event it supersedes.

A streaming aggregation emits only a key's new value, but running totals must also retract the old
one. The latest events are therefore stored in a table sorted by order ID, and each batch is joined
to the stored rows for its orders.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, struct

from martworks.models.changes import EVENT_ORDER
from martworks.operators.joins import filter_by_batch_keys
from martworks.operators.latest import get_latest_per_key
from martworks.storage import KeyedLedger, materialized


def _lookup_stored_events(
    latest: KeyedLedger, incoming: DataFrame, batch_id: int
) -> DataFrame:
    """Look up stored events for the `incoming` orders. The table must exist after the first batch."""
    if batch_id <= 0 and not latest.changes.table.exists():
        return incoming.limit(0)
    stored = latest.changes.read()
    null_key_rows = stored.filter(col("order_id").isNull())
    return latest.outcome(
        filter_by_batch_keys(stored, incoming, "order_id").unionByName(null_key_rows)
    )


@contextmanager
def order_transitions(
    latest: KeyedLedger, events: DataFrame, batch_id: int, *columns: str
) -> Iterator[DataFrame]:
    """Yield a DataFrame of (`order_id`, `old`, `new`) for orders whose `columns` the batch changes.

    `old` and `new` are structs of those columns; `old` is null for an order's first event. Tasks
    keep only each order's latest event before the shuffle, so a hot key does not cause skew.

    The new events are written to `latest` when the `with` block completes, so a batch that fails
    inside the block produces the same transitions on retry.
    """
    event = struct(*EVENT_ORDER, *columns)
    old = col("old")
    new = col("new")
    batch = events.select("order_id", *EVENT_ORDER, *columns)
    latest_in_batch = get_latest_per_key(batch, "order_id", EVENT_ORDER)
    with materialized(latest_in_batch, latest.warehouse.spark) as incoming:
        stored = _lookup_stored_events(latest, incoming, batch_id)
        joined = incoming.select("order_id", event.alias("new")).join(
            stored.select(col("order_id").alias("_known_id"), event.alias("old")),
            equal_null("order_id", "_known_id"),
            "left",
        )
        with materialized(
            joined.filter(old.isNull() | (new > old)).drop("_known_id")
        ) as updates:
            sides = (
                col(side).dropFields(*EVENT_ORDER).alias(side)
                for side in ("old", "new")
            )
            yield updates.select("order_id", *sides).filter(~old.eqNullSafe(new))
            latest.change(updates.select("order_id", "new.*"), batch_id)
