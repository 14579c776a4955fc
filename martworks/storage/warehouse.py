"""Manage the tables under a root folder and register them in Spark's catalog."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from martworks.storage import files
from martworks.storage.scratch import make_scratch_folder, temporary_scratch_folder
from martworks.storage.table import NULL_PARTITION, Table

# Session config key for the namespace prefix, which lets multiple warehouses share a catalog.
PREFIX_SETTING = "spark.martworks.namespacePrefix"


class Warehouse:
    """A collection of relations under one root folder, each named `namespace.relation`.

    Publishing makes a relation available to SQL under its qualified name and, in this session, its
    unqualified name. Catalog tables are external, so the catalog never manages or deletes files.

    Without a root, a temporary warehouse is created in scratch space. Its namespaces get a unique
    prefix, so a trial run never overwrites entries in a shared catalog.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(
            spark, str(root) if root else make_scratch_folder(spark)
        )
        self.prefix = (
            spark.conf.get(PREFIX_SETTING, "") if root else f"trial_{uuid4().hex[:8]}_"
        )

    def path(self, name: str) -> str:
        """Return the storage path for `namespace.relation`."""
        return f"{self.root}/{name.replace('.', '/')}"

    def table(
        self,
        name: str,
        partition_by: Column | None = None,
        sort_by: Sequence[str] = (),
        job: str = "",
        ranged: bool = False,
        arranged: bool = False,
    ) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(
            self.spark, self.path(name), partition_by, sort_by, job, ranged, arranged
        )

    def read(self, name: str) -> DataFrame:
        """Read a stored table."""
        return self.table(name).read()

    def rebuild(self, name: str, df: DataFrame) -> DataFrame:
        """Fully overwrite a table, publish it and return the stored data."""
        self.table(name).write(df)
        return self.publish_table(name)

    @contextmanager
    def bucketed(
        self, df: DataFrame, key: str, sort_buckets: bool = False
    ) -> Iterator[DataFrame]:
        """Bucket `df` by `key` so joins on that key do not reshuffle it. Assumes few rows per key.

        Spark gets bucketing metadata only from the catalog, so a table is registered until the
        block exits. With `sort_buckets`, a range filter on `key` reads only the matching pages.
        """
        spark = self.spark
        name = self._catalog_name(f"scratch.by_{key}_{uuid4().hex}")
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
        if sort_buckets:
            writer = writer.sortBy(key)
        with temporary_scratch_folder(spark) as folder:
            writer.saveAsTable(
                name, "parquet", path=files.qualify_path(spark, f"{folder}/rows")
            )
            try:
                yield spark.table(name)
            finally:
                spark.sql(f"DROP TABLE {name}")

    def publish_table(
        self,
        name: str,
        table: Table | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Publish the current snapshot of `table` as `name`. Defaults to the table of that name."""
        table = table or self.table(name)
        self.publish_files(name, table.location(partitions), table.schema())
        return table.read(partitions)

    def publish_periods(self, name: str, partition_column: str) -> DataFrame:
        """Publish a date-partitioned table, exposing the date as an extra `partition_column`.

        Filters on that column use partition pruning. The result has only the stored columns.
        """
        table = self.table(name)
        schema = table.schema().add(partition_column, "date")
        self.publish_files(
            name, table.path, schema, [partition_column], table.locations()
        )
        return table.read()

    def publish_files(
        self,
        name: str,
        location: str,
        schema: StructType,
        folder_columns: Sequence[str] = (),
        folders: Mapping[str, str] | None = None,
    ) -> None:
        """Publish Parquet files as an external table.

        `folder_columns` are partition columns, discovered from Hive-style `column=value` folders.
        With a single partition column, `folders` can instead map each value to its location.
        """
        definition = {
            "location": files.qualify_path(self.spark, location),
            "columns": [
                [field.name, field.dataType.simpleString()] for field in schema
            ],
            "folder_columns": list(folder_columns),
            "folders": folders,
        }
        self._register_table(name, **definition)
        self._remember(name, definition)

    def publish_view(self, name: str, source: str, query: str) -> DataFrame:
        """Create or replace a view over a published table, which `query` refers to as `source`."""
        definition = {"source": source, "query": query}
        view_df = self._register_view(name, **definition)
        self._remember(name, definition)
        return view_df

    def attach(self) -> dict[str, DataFrame]:
        """Register relations published by earlier sessions and return them by unqualified name.

        Spark's default in-memory catalog does not persist tables across applications.
        """
        relations, definitions = {}, self._published()
        for field, register in (
            ("location", self._register_table),
            ("query", self._register_view),
        ):
            for name, definition in definitions.items():
                if field in definition:
                    relations[_strip_namespace(name)] = register(name, **definition)
        return relations

    def superseded_paths(self) -> list[str]:
        """List data folders and manifests that no table or published relation still references."""
        manifest_folders = files.glob_paths(self.spark, f"{self.root}/*/*/versions")
        tables = [
            Table(self.spark, path.removesuffix("/versions"))
            for path in manifest_folders
        ]
        unused = [
            path
            for table in tables
            if table.exists()
            for path in table.superseded_paths()
        ]
        published_paths = set()
        for definition in self._published().values():
            if "location" in definition:
                published_paths.update(
                    files.glob_paths(self.spark, definition["location"])
                )
                published_paths.update((definition["folders"] or {}).values())
        return [path for path in unused if path not in published_paths]

    def _remember(self, name: str, definition: dict) -> None:
        catalog_entry = Table(self.spark, f"{self.root}/catalog/{name}")
        if catalog_entry.progress() != definition:
            catalog_entry.record(definition)

    def _published(self) -> dict[str, dict]:
        """Return the definitions of the published tables and views, keyed by name."""
        return {
            path.rpartition("/")[2]: definition
            for path in files.glob_paths(self.spark, f"{self.root}/catalog/*")
            if (definition := Table(self.spark, path).progress())
        }

    def _catalog_name(self, name: str) -> str:
        """Return the relation's prefixed catalog name, creating its namespace if needed."""
        namespace = name.partition(".")[0]
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{namespace} LOCATION :folder",
            args={"folder": self.path(namespace)},
        )
        return self.prefix + name

    def _register_table(
        self,
        name: str,
        location: str,
        columns: list[list[str]],
        folder_columns: list[str],
        folders: Mapping[str, str] | None,
    ) -> DataFrame:
        spark = self.spark
        table_name = self._catalog_name(name)
        sql_args = {"location": location}
        is_registered = self._is_registered(table_name)
        schema_matches = is_registered and columns == list(
            map(list, spark.table(table_name).dtypes)
        )
        if schema_matches and not folder_columns:
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION :location", args=sql_args)
        else:
            columns_ddl = ", ".join(f"`{column}` {dtype}" for column, dtype in columns)
            partition_clause = (
                f"PARTITIONED BY ({', '.join(folder_columns)})"
                if folder_columns
                else ""
            )
            if is_registered:
                spark.sql(f"DROP TABLE {table_name}")
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {partition_clause} LOCATION :location",
                args=sql_args,
            )
            if folders:
                self._add_partitions(table_name, *folder_columns, folders)
            elif folder_columns and folders is None:
                spark.catalog.recoverPartitions(table_name)
        return self._alias(name)

    def _add_partitions(
        self, table_name: str, column: str, folders: Mapping[str, str]
    ) -> None:
        values = [
            "NULL" if value == NULL_PARTITION else f"'{value}'" for value in folders
        ]
        clauses = " ".join(
            f"PARTITION ({column} = {value}) LOCATION ?" for value in values
        )
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD {clauses}", args=list(folders.values())
        )

    def _is_registered(self, table_name: str) -> bool:
        """Return whether the table is in the catalog.

        Raises ValueError if it is not external, so that a managed table is never replaced.
        """
        if not self.spark.catalog.tableExists(table_name):
            return False
        if self.spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(
                f"The catalog already has a {table_name} that is not this warehouse's"
            )
        return True

    def _register_view(self, name: str, source: str, query: str) -> DataFrame:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._catalog_name(name)} "
            f"AS WITH source AS (SELECT * FROM {self.prefix}{source}) {query}"
        )
        return self._alias(name)

    def _alias(self, name: str) -> DataFrame:
        df = self.spark.table(self.prefix + name)
        df.createOrReplaceTempView(_strip_namespace(name))
        return df


def _strip_namespace(name: str) -> str:
    return name.rpartition(".")[2]
