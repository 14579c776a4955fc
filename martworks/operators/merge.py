"""Merge a batch into a stored table by key, rewriting only the affected partitions."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, equal_null, lit, struct

from martworks.operators.joins import lookup_join, filter_by_batch_keys
from martworks.session import cached
from martworks.storage import Draft, Table, materialized


@dataclass(frozen=True, eq=False)
class ChangeSet:
    """The changes in a merge: the affected `keys` and their `removed` and `added` rows.

    `keys` contains only the key column, with distinct values. Downstream tables use the changed
    rows to update incrementally. They are committed first and the merged table last, so retrying
    an interrupted run produces the same change set.
    """

    keys: DataFrame
    removed: DataFrame
    added: DataFrame

    def touched(self) -> DataFrame:
        """Return the union of removed and added rows."""
        return self.removed.unionByName(self.added)

    def applied_to(self, stored: DataFrame) -> DataFrame:
        """Return the unaffected rows of `stored` plus all added rows."""
        (key,) = self.keys.columns
        return self.added.unionByName(lookup_join(stored, self.keys, key, "left_anti"))

    def prepare(self, table: Table, progress: Any = None) -> Draft:
        """Rewrite the partitions with added or removed rows, without committing."""
        if not table.exists():
            return table.prepare(self.added, progress=progress)
        partitions = table.partitions_of(self.touched())
        return table.prepare(
            self.applied_to(table.read(partitions)), partitions, progress
        )


@contextmanager
def upsert_changes(
    stored: DataFrame | None, batch: DataFrame, key: str
) -> Iterator[ChangeSet]:
    """Yield the change set for upserting the batch, computing it only once.

    Both sides must have one row per key; `stored` is None before the initial load. Rows identical
    to their stored version are skipped.
    """
    if stored is None:
        yield ChangeSet(batch.select(key), batch.limit(0), batch)
        return

    def to_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(key, struct(*batch.columns).alias(alias))

    old, new = col("old"), col("new")
    with materialized(batch) as incoming:
        matched = filter_by_batch_keys(stored, incoming, key)
        joined = to_struct(incoming, "new").join(to_struct(matched, "old"), key, "left")
        with cached(
            joined.filter(~old.eqNullSafe(new)).select(key, old, new)
        ) as changed:
            removed = changed.filter(old.isNotNull()).select("old.*")
            yield ChangeSet(changed.select(key), removed, changed.select("new.*"))


@contextmanager
def replacing_changes(
    stored: DataFrame, keys: DataFrame, rows: DataFrame
) -> Iterator[ChangeSet]:
    """Yield the change set that replaces the stored rows for `keys` with `rows`.

    `rows` has at most one row per key; keys without one are deleted. `stored` may contain duplicate
    keys. A key whose only stored row already matches is skipped. `keys` and `rows` are read several
    times, so they should be cheap to read.
    """
    (key,) = keys.columns
    matched = filter_by_batch_keys(stored, keys, key).withColumn("_wanted", lit(False))
    row_counts = (
        matched.unionByName(rows.withColumn("_wanted", lit(True)))
        .groupBy(*rows.columns)
        .agg(
            count_if(~col("_wanted")).alias("_stored"),
            count_if("_wanted").alias("_wanted"),
        )
    )
    with (
        materialized(row_counts.filter(col("_stored") != col("_wanted"))) as mismatched,
        materialized(mismatched.select(key).distinct()) as changed_keys,
    ):
        removed = mismatched.filter(col("_stored") > 0).select(*rows.columns)
        yield ChangeSet(
            changed_keys, removed, lookup_join(rows, changed_keys, key, "left_semi")
        )


def read_if_exists(table: Table) -> DataFrame | None:
    """Read the table, or return None before its initial load."""
    return table.read() if table.exists() else None


def upsert(table: Table, batch: DataFrame, key: str, progress: Any = None) -> None:
    """Upsert a batch that has one row per key. The operation is idempotent."""
    with upsert_changes(read_if_exists(table), batch, key) as changes:
        changes.prepare(table, progress).commit()


def replace_keys(
    table: Table, keys: DataFrame, rows: DataFrame, progress: Any = None
) -> None:
    """Replace all stored rows for `keys` with `rows`, deleting keys that have no replacement.

    Rows are not compared, so locating the old rows reads only the key and partition columns.
    """
    (key,) = keys.columns
    ChangeSet(keys, filter_by_batch_keys(table.read(), keys, key), rows).prepare(
        table, progress
    ).commit()


def filter_by_groups(
    rows: DataFrame, groups: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter `rows` with a null-safe join on the single column of `groups`."""
    (column,) = groups.columns
    return rows.join(groups.toDF("_group"), equal_null(column, "_group"), how)


def replace_groups(
    table: Table, groups: DataFrame, updates: DataFrame, progress: Any = None
) -> None:
    """Replace the rows matching `groups` with `updates` in an unpartitioned aggregate table."""
    unchanged = filter_by_groups(table.read(), groups, "left_anti")
    table.write(unchanged.unionByName(updates), progress=progress)
