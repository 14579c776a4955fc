"""Incremental ingestion of feeds with multiple deliveries, each identified by its timestamp.

Parquet readers cannot push down filters on TIMESTAMP_NTZ columns, so each source file is read once,
on discovery, into a landing table partitioned by delivery. All jobs in a warehouse share the
landing tables.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    translate,
    unix_micros,
    when,
)

from martworks.sources.raw import SCHEMAS, Sources, source_path
from martworks.storage import Ledger, Table, Warehouse, files

log = logging.getLogger(__name__)

NO_DELIVERY_TIME = datetime.min

# The timestamp column that identifies a delivery in each feed.
BATCH_TIME_COLUMNS = {
    "raw_order_deliveries": "delivered_at",
    "raw_customer_extracts": "extracted_at",
}


def _parse_partition_time(partition: str) -> datetime:
    return datetime.fromisoformat(partition.partition("_")[0])


@dataclass(frozen=True)
class Feed:
    """A feed's landing table, with deliveries stored in partitions named `<time>_<load_id>`."""

    table: Table

    def times(
        self, watermark: str | None = None, until: datetime = datetime.max
    ) -> list[datetime]:
        """Return sorted delivery times after the ISO timestamp `watermark`, through `until`."""
        after = datetime.fromisoformat(watermark) if watermark else NO_DELIVERY_TIME
        return sorted(
            t
            for t in set(map(_parse_partition_time, self.table.partitions()))
            if after < t <= until
        )

    def read(self, *batch_times: datetime) -> DataFrame:
        """Read the raw rows for the given delivery times, scanning only their partitions."""
        partitions = [
            name
            for name in self.table.partitions()
            if _parse_partition_time(name) in batch_times
        ]
        return self.table.read(partitions)

    def pending(self, watermark: str | None) -> Iterator[tuple[datetime, DataFrame]]:
        """Yield the timestamp and rows of each delivery after `watermark`, oldest first.

        A feed with no deliveries yet yields one empty batch at `NO_DELIVERY_TIME`, so that a job
        creates its tables on the first run.
        """
        batch_times = self.times(watermark)
        if watermark is None and not batch_times:
            yield NO_DELIVERY_TIME, self.read()
        for batch_number, batch_time in enumerate(batch_times, start=1):
            log.info(
                "Batch %d of %d, made at %s", batch_number, len(batch_times), batch_time
            )
            yield batch_time, self.read(batch_time)


def _list_source_files(warehouse: Warehouse, path: str) -> DataFrame:
    """List the source's files without reading their contents.

    Files in a folder are identified by `path`. A single-file source can only grow by being
    overwritten, so it also gets an `edition` derived from its size and modification time.
    """
    files_df = warehouse.spark.read.format("binaryFile").load(path)
    is_single_file = col("path") == files.qualify_path(warehouse.spark, path)
    file_version = concat_ws("@", "length", unix_micros("modificationTime"))
    return files_df.select(
        "path", when(is_single_file, file_version).otherwise("").alias("edition")
    )


def land_feed(warehouse: Warehouse, sources: Sources, name: str) -> Feed:
    """Load a feed's new files into its landing table in a single scan, and return the feed.

    A load that was interrupted before recording its files is rerun, overwriting the failed attempt.
    """
    new_files_df = _list_source_files(
        warehouse, source_path(warehouse.spark, sources, name)
    )
    table = warehouse.table(f"landed.{name}")
    file_ledger = Ledger(warehouse, f"landed.{name}_files")
    load_id = (file_ledger.table.progress() or 0) + 1
    if load_id > 1:
        new_files_df = new_files_df.join(
            file_ledger.read(), new_files_df.columns, "left_anti"
        )
    paths = [row.path for row in new_files_df.collect()]
    if paths or load_id == 1:
        batch_time = col(BATCH_TIME_COLUMNS[name])
        partition_expr = concat(
            translate(batch_time.cast("string"), " :-", "T"), lit(f"_{load_id}")
        )
        existing_partitions = table.partitions() if table.exists() else []
        retry_partitions = [
            name for name in existing_partitions if name.endswith(f"_{load_id}")
        ]
        df = (
            warehouse.spark.read.schema(SCHEMAS[name])
            .parquet(*paths)
            .filter(batch_time.isNotNull())
        )
        replace(table, partition_by=partition_expr).write(df, retry_partitions)
        file_ledger.append(new_files_df, load_id)
        _warn_of_late_rows(
            name,
            set(existing_partitions).difference(retry_partitions),
            set(table.partitions()),
        )
    return Feed(table)


def _warn_of_late_rows(
    name: str, partitions_before: set[str], partitions_after: set[str]
) -> None:
    latest_time = max(
        map(_parse_partition_time, partitions_before), default=NO_DELIVERY_TIME
    )
    for time in sorted(
        t
        for t in map(_parse_partition_time, partitions_after - partitions_before)
        if t <= latest_time
    ):
        log.warning(
            "%s has late rows for %s; jobs that are past it will not take them",
            name,
            time,
        )
