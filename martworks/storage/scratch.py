"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from martworks.storage import files


@cache
def _get_local_folder() -> str:
    return tempfile.mkdtemp(prefix="martworks-")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_folder()


def make_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under `spark.checkpoint.dir` that is deleted when the application exits."""
    return files.make_temporary_folder(spark, _get_shared_folder(spark))


def temporary_scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a folder under `spark.checkpoint.dir` that is deleted when the block exits."""
    return files.temporary_folder(spark, _get_shared_folder(spark))


def _materialize_to_parquet(
    rows: DataFrame, folder: str, reader: SparkSession
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return reader.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch space and read them back, so they are computed only once.

    This truncates the lineage and gives Spark accurate size statistics for deciding whether to
    use a broadcast join.
    """
    return _materialize_to_parquet(
        rows, make_scratch_folder(rows.sparkSession), rows.sparkSession
    )


@contextmanager
def materialized(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on block exit so long-running streams do not leak files.

    The data is read back in the `reader` session, which defaults to the DataFrame's own session.
    """
    spark = reader or rows.sparkSession
    with temporary_scratch_folder(spark) as folder:
        yield _materialize_to_parquet(rows, folder, spark)
