"""A versioned Parquet table with atomic full or partition overwrites and snapshot reads.

Spark's overwrite deletes the old files before the new ones exist, so a job that fails mid-write
loses the table, and a job cannot overwrite its own input. Here every write goes to a new folder
and is committed by creating a small manifest that lists the active folders:

    data/<write_id>/[part=<value>/]*.parquet
    versions/0000000007.json
    last_version.json           a version hint, so readers need not list all versions

A table supports one writer at a time. Nothing is ever deleted; `superseded_paths` lists what the
platform's retention job may remove.
"""

from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from martworks.storage import files

_PARTITION_COLUMN = "part"
_SORTED_PAGE_ROWS = 2000
NULL_PARTITION = "none"


class MissingTableError(LookupError):
    """Raised when a required source is missing or a required table has not been built."""


@dataclass(frozen=True)
class _Version:
    """A version manifest. `folders` is keyed by partition and `progress` by job."""

    number: int
    schema: dict
    folders: dict[str, str]
    progress: dict[str, Any]

    def folders_of(self, partitions: Collection[str] | None) -> list[str]:
        selected = (
            self.folders.keys()
            if partitions is None
            else self.folders.keys() & partitions
        )
        return [self.folders[name] for name in sorted(selected)]

    def read(self, table: "Table", partitions: Collection[str] | None) -> DataFrame:
        paths = [
            f"{table.path}/data/{folder}" for folder in self.folders_of(partitions)
        ]
        return table.spark.read.schema(StructType.fromJson(self.schema)).parquet(*paths)

    def commit(self, table: "Table") -> None:
        files.create_json_atomically(
            table.spark, _get_version_path(table, self.number), asdict(self)
        )
        files.write_json(table.spark, _get_version_hint_path(table), self.number)

    def followed_by(self, job: str, progress: Any, **changes: Any) -> "_Version":
        updated_progress = (
            self.progress if progress is None else self.progress | {job: progress}
        )
        return replace(
            self, number=self.number + 1, progress=updated_progress, **changes
        )


def _get_version_path(table: "Table", version: int) -> str:
    return f"{table.path}/versions/{version:010d}.json"


def _get_version_hint_path(table: "Table") -> str:
    return f"{table.path}/last_version.json"


_EMPTY_VERSION = _Version(0, StructType().jsonValue(), {}, {})


@dataclass(frozen=True, eq=False)
class Draft:
    """A staged write whose data files are complete but not yet visible to the table's readers.

    It can be validated, or used to derive other tables, before it is committed. `replaced` lists
    the partitions it overwrites, or is None for a full overwrite.
    """

    table: "Table"
    replaced: Collection[str] | None
    _version: _Version

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, with the staged write applied."""
        return self._version.read(self.table, partitions)

    def commit(self) -> None:
        """Commit the staged write. Fails if another write has been committed in the meantime."""
        self._version.commit(self.table)


@dataclass(frozen=True, eq=False)
class Table:
    """A versioned table stored under `path`.

    `partition_by` is an expression over the table's columns whose values are safe in a folder
    name, such as a month. Without it, a write produces a single partition named by `segment`.

    With `sort_by`, each write is rebalanced into evenly sized files, even within a skewed
    partition, and sorted into small Parquet pages, so selective filters on those columns can skip
    most rows. `ranged` uses range partitioning to give files non-overlapping key ranges, at the
    cost of computing the input twice. `arranged` marks the input as already range-partitioned, so
    it is sorted without a shuffle.

    Progress is tracked separately for each `job` that writes to the table.
    """

    spark: SparkSession
    path: str
    partition_by: Column | None = None
    sort_by: Sequence[str] = ()
    job: str = ""
    ranged: bool = False
    arranged: bool = False
    segment: str = "all"

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the latest version number, or 0. Lists manifests only if the hint is unusable."""
        version = None
        if files.exists(self.spark, _get_version_hint_path(self)):
            with suppress(Py4JJavaError, ValueError):
                version = files.read_json(self.spark, _get_version_hint_path(self))
        if version is None or not files.exists(
            self.spark, _get_version_path(self, version)
        ):
            latest_path = files.get_last_glob_match(
                self.spark, f"{self.path}/versions/*.json"
            )
            return (
                int(latest_path.rpartition("/")[2].removesuffix(".json"))
                if latest_path
                else 0
            )
        while files.exists(self.spark, _get_version_path(self, version + 1)):
            version += 1
        return version

    def schema(self) -> StructType:
        """Return the table's schema."""
        return StructType.fromJson(self._required_version().schema)

    def has_columns_of(self, df: DataFrame) -> bool:
        """Return whether the table's column names, order and types match those of `df`."""
        return self.schema().simpleString() == df.schema.simpleString()

    def progress(self) -> Any:
        """Return the progress last recorded by this table's `job`, or None."""
        return self.progress_by_job().get(self.job)

    def progress_by_job(self) -> dict[str, Any]:
        """Return the progress last recorded by each job that writes to the table."""
        return self._version().progress

    def partitions(self) -> list[str]:
        """Return the sorted names of the populated partitions."""
        return sorted(self._required_version().folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted names of the partitions that `df` would be written to."""
        if self.partition_by is None:
            return [self.segment]
        return sorted(
            row[0] for row in df.select(self._partition()).distinct().collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        return self._required_version().read(self, partitions)

    def location(self, partitions: Collection[str] | None = None) -> str:
        """Return a single glob matching the active folders, for the catalog and other readers."""
        folders = self._required_version().folders_of(partitions)
        if not folders:
            return files.make_folder(self.spark, f"{self.path}/empty")
        if len(folders) == 1:
            return f"{self.path}/data/{folders[0]}"
        return f"{self.path}/data/{{{','.join(folders)}}}"

    def locations(self) -> dict[str, str]:
        """Return the path of each partition's active folder."""
        folders = self._required_version().folders
        return {name: f"{self.path}/data/{folder}" for name, folder in folders.items()}

    def write(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        progress: Any = None,
    ) -> None:
        """Atomically overwrite the table, or only the given partitions, with `df`.

        A listed partition with no rows in `df` is emptied. `progress` is any JSON value; it is
        committed together with the data, so a rerun can tell whether this write succeeded.
        If it is omitted, the job's previous progress is preserved.
        """
        self.prepare(df, partitions, progress).commit()

    def prepare(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        progress: Any = None,
    ) -> Draft:
        """Stage a `write` without committing it."""
        base_version, retained = self._version(), {}
        if partitions is not None:
            retained = {
                name: folder
                for name, folder in base_version.folders.items()
                if name not in partitions
            }
        if retained and not self.has_columns_of(df):
            raise ValueError(
                f"Changing the columns of {self.path} needs a write of all its rows"
            )

        written = self._write_files(df)
        if conflicts := sorted(written.keys() & retained.keys()):
            raise ValueError(
                f"Rows for {self.path} fall into partitions not replaced: {conflicts}"
            )
        metadata = {"schema": df.schema.jsonValue(), "folders": retained | written}
        return Draft(
            self, partitions, base_version.followed_by(self.job, progress, **metadata)
        )

    def record(self, progress: Any) -> None:
        """Commit new `progress` without changing the data."""
        self._version().followed_by(self.job, progress).commit(self)

    def superseded_paths(self) -> list[str]:
        """List unreferenced data folders, including uncommitted writes, and old manifests."""
        active_folders = tuple(self._required_version().folders.values())
        partitions = files.glob_paths(
            self.spark, f"{self.path}/data/*/{_PARTITION_COLUMN}=*"
        )
        partitioned = {path.rpartition("/")[0] for path in partitions}
        unpartitioned = (
            set(files.glob_paths(self.spark, f"{self.path}/data/*")) - partitioned
        )
        unused = sorted(
            path
            for path in (*partitions, *unpartitioned)
            if not path.endswith(active_folders)
        )
        return (
            unused + files.glob_paths(self.spark, f"{self.path}/versions/*.json")[:-1]
        )

    def _partition(self) -> Column:
        return coalesce(self.partition_by.cast("string"), lit(NULL_PARTITION))

    def _write_files(self, df: DataFrame) -> dict[str, str]:
        """Write `df` to a new folder and return each partition's path relative to `data/`."""
        write_id = uuid4().hex[:12]
        target = f"{self.path}/data/{write_id}"
        partition_columns = [] if self.partition_by is None else [_PARTITION_COLUMN]
        if partition_columns:
            df = df.select("*", self._partition().alias(_PARTITION_COLUMN))
        sort_columns = [*partition_columns, *self.sort_by]
        options = {}
        if self.sort_by:
            if self.ranged:
                df = df.repartitionByRange(*sort_columns)
            elif not self.arranged:
                df = df.hint("rebalance", *partition_columns)
            df = df.sortWithinPartitions(*sort_columns)
            options["parquet.page.row.count.limit"] = _SORTED_PAGE_ROWS
        df.write.options(**options).partitionBy(*partition_columns).parquet(target)
        if not partition_columns:
            return {self.segment: write_id}
        folders = files.glob_paths(self.spark, f"{target}/{_PARTITION_COLUMN}=*")
        partition_values = [folder.rpartition("=")[2] for folder in folders]
        return {
            value: f"{write_id}/{_PARTITION_COLUMN}={value}"
            for value in partition_values
        }

    def _version(self) -> _Version:
        if version := self.version():
            return _Version(
                **files.read_json(self.spark, _get_version_path(self, version))
            )
        return _EMPTY_VERSION

    def _required_version(self) -> _Version:
        version = self._version()
        if version is _EMPTY_VERSION:
            raise MissingTableError(
                f"No table is stored at {self.path}; build the warehouse first"
            )
        return version
