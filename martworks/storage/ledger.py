"""Append-only tables with tiered compaction, so small changes need only small writes.

Each append adds a segment to a stored table. When a level reaches `SEGMENTS_PER_LEVEL` segments,
they are compacted into one segment at the next level. After n appends a table has O(log n)
segments, and each row has been rewritten O(log n) times.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martworks.storage.table import Table
from martworks.storage.warehouse import Warehouse

SEGMENTS_PER_LEVEL = 8

_SELECT_ALL_QUERY = "SELECT * FROM source"


def _run_query(query: str, source_df: DataFrame) -> DataFrame:
    return source_df.sparkSession.sql(
        f"WITH source AS (SELECT * FROM {{rows}}) {query}", rows=source_df
    )


@dataclass(frozen=True, eq=False)
class Ledger:
    """An append-only warehouse table whose segments are each sorted by `sort_by`.

    `merge` is a SQL query over `source` that compacts consecutive segments and may reduce their
    row count.
    """

    warehouse: Warehouse
    name: str
    sort_by: Sequence[str] = ()
    merge: str = _SELECT_ALL_QUERY

    @property
    def table(self) -> Table:
        """The underlying table that stores the segments."""
        return self.warehouse.table(self.name, sort_by=self.sort_by)

    def read(self) -> DataFrame:
        """Read all segments."""
        return self.table.read()

    def append(self, df: DataFrame, run_id: Any = None) -> None:
        """Atomically append `df`, unless `run_id` is given and matches the last recorded run."""
        if run_id is None or self.table.progress() != run_id:
            self._merge_full_levels()
            self._segment(0).write(df, [], run_id)

    def publish(self) -> DataFrame:
        """Register all segments in the catalog as one table under the ledger's name."""
        return self.warehouse.publish_table(self.name)

    def _segment(self, level: int) -> Table:
        return replace(
            self.table, segment=f"{level}-{self.table.version()}", ranged=level > 0
        )

    def _merge_full_levels(self) -> None:
        for level in count() if self.table.exists() else ():
            segments = [
                name for name in self.table.partitions() if name.startswith(f"{level}-")
            ]
            if len(segments) < SEGMENTS_PER_LEVEL:
                return
            self._segment(level + 1).write(
                _run_query(self.merge, self.table.read(segments)), segments
            )


@dataclass(frozen=True, eq=False)
class KeyedLedger:
    """A merge-on-read relation with one row per `key`, which is its first column.

    Changes are appended to `state.<relation>_changes`, and the relation is published as a view of
    the latest row per key.
    """

    warehouse: Warehouse
    name: str
    key: str

    @property
    def changes(self) -> Ledger:
        """The change ledger, with an `_entry` sequence number and a `_removed` tombstone flag."""
        table_name = f"state.{self.name.rpartition('.')[2]}_changes"
        return Ledger(self.warehouse, table_name, [self.key], self._last_changes)

    def change(
        self, df: DataFrame, run_id: Any, removed: DataFrame | None = None
    ) -> None:
        """Upsert `df` and delete the keys in `removed`, unless `run_id` was the last run applied.

        `df` must have one row per key and share no keys with `removed`.
        """
        df = df.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones_df = removed.select(self.key, lit(True).alias("_removed"))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        sequence_number = lit(self.changes.table.version()).cast("long")
        self.changes.append(df.withColumn("_entry", sequence_number), run_id)

    def read(self) -> DataFrame:
        """Read the current rows. A single segment is already unique by key and needs no shuffle."""
        latest_query = (
            self._last_changes
            if len(self.changes.table.partitions()) > 1
            else _SELECT_ALL_QUERY
        )
        return _run_query(self._present(latest_query), self.changes.read())

    def outcome(self, changes_df: DataFrame) -> DataFrame:
        """Return the current rows for a set of keys, given their full change history."""
        return _run_query(self._present(self._last_changes), changes_df)

    def publish(self) -> DataFrame:
        """Register a view of the current rows under the relation's name, and return them."""
        self.changes.publish()
        self.warehouse.publish_view(
            self.name, self.changes.name, self._present(self._last_changes)
        )
        return self.read()

    @property
    def _last_changes(self) -> str:
        latest_expr = f"max_by(struct(* EXCEPT ({self.key})), _entry) AS change"
        latest_per_key = (
            f"SELECT {self.key}, {latest_expr} FROM source GROUP BY {self.key}"
        )
        return f"SELECT {self.key}, change.* FROM ({latest_per_key})"

    @staticmethod
    def _present(latest_query: str) -> str:
        return f"SELECT * EXCEPT (_removed, _entry) FROM ({latest_query}) WHERE NOT _removed"
