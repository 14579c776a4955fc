"""Micro-batch runner for file streams, and idempotent writes that make batch retries safe."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martworks.session import with_settings
from martworks.sources import Sources, stream_source
from martworks.storage import Ledger, Table, Warehouse, files, materialized

# ID of the empty batch that creates a job's tables when no input has arrived yet.
NO_BATCH_ID = -1

# Keep state on executor disks and checkpoint only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream.

    If `every` is set, e.g. "1 minute", the stream polls for new files at that interval until it is
    stopped; otherwise it processes the available files and returns. Batch size is limited by
    `files_per_batch` if set, and by `bytes_per_batch` otherwise.
    """

    every: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 256 * 2**30


CATCH_UP = Pace()


def run_stream(
    warehouse: Warehouse,
    job_name: str,
    sources: Sources,
    source_name: str,
    process_batch: Callable[[DataFrame, int], None],
    pace: Pace,
    stateful_transform: Callable[[DataFrame], DataFrame] | None = None,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call `process_batch` with each new batch and its ID, resuming from the job's checkpoint.

    With a `stateful_transform`, such as an aggregation, `process_batch` receives the updated rows.
    They are materialized first, because Spark commits a batch's state only if all its rows are
    consumed, and it disables adaptive query execution in the stream's own session. `settings`
    apply to this stream only.
    """
    if pace.files_per_batch:
        rate_limit = {"maxFilesPerTrigger": str(pace.files_per_batch)}
    else:
        rate_limit = {"maxBytesPerTrigger": str(pace.bytes_per_batch)}
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    spark = warehouse.spark
    checkpoint = warehouse.path(f"checkpoints.{job_name}")

    def process_updates(updates: DataFrame, batch_id: int) -> None:
        with materialized(updates, spark) as materialized_updates:
            process_batch(materialized_updates, batch_id)

    with with_settings(spark, STATE_STORE_SETTINGS | dict(settings or {})):
        stream = stream_source(spark, sources, source_name, **rate_limit)
        stream = stateful_transform(stream) if stateful_transform else stream
        writer = stream.writeStream.foreachBatch(
            process_updates if stateful_transform else process_batch
        )
        query = (
            writer.outputMode("update")
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )
    query.awaitTermination()
    if files.get_last_glob_match(spark, f"{checkpoint}/offsets/[0-9]*") is None:
        process_batch(spark.read.schema(stream.schema).parquet(), NO_BATCH_ID)


def sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed measures per key, dropping keys whose first measure (a count) sums to 0."""
    measure_cols = [name for name in deltas.columns if name not in keys]
    totals = deltas.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
    return totals.filter(col(measure_cols[0]) != 0)


def add_to_totals(
    table: Table, deltas: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a batch's signed deltas to the stored totals per key, unless already applied."""
    if table.progress() != batch_id:
        combined = deltas.unionByName(table.read()) if table.exists() else deltas
        table.write(sum_deltas(combined, keys), progress=batch_id)


def append_batch(
    warehouse: Warehouse, table_name: str, df: DataFrame, batch_id: int
) -> None:
    """Append a batch of unkeyed rows atomically and idempotently, then publish the table."""
    ledger = Ledger(warehouse, table_name)
    ledger.append(df, batch_id)
    ledger.publish()
