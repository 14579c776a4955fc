"""An append-only log of deduplicated change events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from martworks.functions.times import epoch_ms_to_date
from martworks.storage import Ledger, Warehouse

# Batches covering more days than this use a single time range filter instead of one per day.
_MAX_SPANS = 100


@dataclass(frozen=True)
class ChangeLog:
    """A named log of events with `event_id` and `ts_ms`. Events with the same ID are duplicates."""

    warehouse: Warehouse
    name: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read all events. Files are sorted by `ts_ms`, enabling data skipping on that column."""
        if self._ledger.table.exists():
            return self._ledger.read()
        return self.warehouse.spark.read.schema(self.schema).parquet()

    def unseen(self, events_df: DataFrame) -> DataFrame:
        """Deduplicate a batch and return the events that are not already in the log.

        Duplicates share a timestamp, so only the batch's time range within each day is scanned,
        regardless of how late the events arrive or how large the log is.
        """
        daily_ranges_df = events_df.groupBy(epoch_ms_to_date(col("ts_ms"))).agg(
            F.min("ts_ms"), F.max("ts_ms")
        )
        time_ranges = (
            sorted(row[1:] for row in daily_ranges_df.collect())
            if self._ledger.table.exists()
            else []
        )
        if not time_ranges:
            return events_df.distinct()
        if len(time_ranges) > _MAX_SPANS:
            time_ranges = [(time_ranges[0][0], max(end for _, end in time_ranges))]
        time_filter = " OR ".join(
            f"(ts_ms >= {start} AND ts_ms <= {end})" for start, end in time_ranges
        )
        return events_df.distinct().join(
            self.read().filter(time_filter), "event_id", "left_anti"
        )

    def append(self, events_df: DataFrame) -> None:
        """Atomically append events in time order. Filter with `unseen` first to deduplicate."""
        self._ledger.append(events_df.select(*self.schema.names))

    def publish(self) -> DataFrame:
        """Register the log in the catalog and return its events."""
        return self._ledger.publish()

    @property
    def _ledger(self) -> Ledger:
        return Ledger(self.warehouse, self.name, ["ts_ms"])
