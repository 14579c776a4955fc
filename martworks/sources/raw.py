"""Schemas and readers for the raw sources, keyed by logical name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from martworks.storage import MissingTableError, files

# Either a folder containing `<name>.parquet` for every source, or a mapping of source name to path.
# Each path is a single Parquet file or a folder of Parquet files.
Sources = str | Mapping[str, str]

_INTEGER = LongType()
_TEXT = StringType()
_NUMBER = DoubleType()
_TIME = TimestampNTZType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


_CUSTOMERS_SCHEMA = _build_schema(
    customer_id=_INTEGER, name=_TEXT, email=_TEXT, country=_TEXT, created_at=_TEXT
)
_ORDERS_SCHEMA = _build_schema(
    order_id=_INTEGER,
    customer_id=_INTEGER,
    order_date=_TEXT,
    status=_TEXT,
    total_amount=_NUMBER,
)

SCHEMAS = {
    "raw_customers": _CUSTOMERS_SCHEMA,
    "raw_orders": _ORDERS_SCHEMA,
    "raw_order_items": _build_schema(
        order_item_id=_INTEGER,
        order_id=_INTEGER,
        product_id=_INTEGER,
        product_name=_TEXT,
        category=_TEXT,
        unit_price=_NUMBER,
        quantity=_INTEGER,
        subtotal=_NUMBER,
    ),
    "raw_order_deliveries": _build_schema(
        *_ORDERS_SCHEMA, channel=_TEXT, delivered_at=_TIME
    ),
    "raw_customer_extracts": _build_schema(*_CUSTOMERS_SCHEMA, extracted_at=_TIME),
    "raw_cdc_events": _build_schema(
        event_id=_TEXT,
        entity=_TEXT,
        op=_TEXT,
        event_key=_TEXT,
        order_id=_INTEGER,
        customer_id=_INTEGER,
        status=_TEXT,
        total_amount=_NUMBER,
        event_timestamp=_TEXT,
        ts_ms=_INTEGER,
    ),
    "raw_cdc_messages": _build_schema(
        message_id=_INTEGER, event_key=_TEXT, payload=_TEXT, received_at=_TIME
    ),
}


def source_path(spark: SparkSession, sources: Sources, name: str) -> str:
    """Resolve a source's path and check that it exists.

    Without the check, a catalog table or a stream would treat a mistyped path as an empty source.
    """
    if name not in SCHEMAS:
        raise ValueError(f"Unknown source {name!r}; choose from {', '.join(SCHEMAS)}")
    if not isinstance(sources, Mapping):
        path = f"{str(sources).rstrip('/')}/{name}.parquet"
    elif name in sources:
        path = str(sources[name]).rstrip("/")
    else:
        raise MissingTableError(f"No location is given for the source {name}")
    if files.get_last_glob_match(spark, path) is None:
        raise MissingTableError(f"The source {name} is not at {path}")
    return path


def read_source(spark: SparkSession, sources: Sources, name: str) -> DataFrame:
    """Read a source with its declared schema."""
    path = source_path(spark, sources, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def no_rows(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the source's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet()


def stream_source(
    spark: SparkSession, sources: Sources, name: str, **options: str
) -> DataFrame:
    """Read a source as a stream. `options` are passed to Spark's file stream source."""
    parent, separator, basename = source_path(spark, sources, name).rpartition("/")
    # File streams reject a single-file path but accept a glob, which also works for folders.
    pattern = f"{parent}{separator}{{{basename}}}"
    # By default Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    return reader.options(**options).parquet(pattern)
