"""Helpers for corpus jobs: reading tables, locating public tokenizers and sizing Arrow batches."""

import os

from pyspark.sql import DataFrame, SparkSession

PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless the session already sets a limit.

    The default is 64 MB, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` under `directory`."""
    return spark.read.parquet(f"{str(directory).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {filename}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(directory, filename)
