"""Decode and validate JSON change messages from the broker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from martworks.functions.parsing import timestamp_sql

# The payload's top-level fields. Others are ignored.
PAYLOAD_SCHEMA = {
    "event_id": "string",
    "op": "string",
    "order_id": "bigint",
    "customer_id": "bigint",
    "status": "string",
    "total_amount": "double",
    "event_timestamp": "string",
    "ts_ms": "bigint",
}
REQUIRED_FIELDS = ("event_id", "op", "order_id", "ts_ms")
OPERATIONS = ("c", "u", "d")

# Session config required by `decode_messages`. For duplicate JSON keys, the last value is used.
DECODER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add a typed `event` struct and a rejection `reason` (null if valid) to each message.

    A payload must be a single complete JSON object whose required fields match the schema types
    exactly: neither the string "7" nor the number 7.5 is a valid order ID.
    """
    # Spark's JSON parsers ignore trailing content. To detect it, wrap the payload in an array with
    # its own hash as a sentinel: it is one complete value only if the hash is the second element.
    sentinel = xxhash64("payload")
    wrapped = try_parse_json(concat(lit("["), "payload", lit(","), sentinel, lit("]")))

    def get_field(name: str, dtype: str) -> Column:
        return try_variant_get("_json", f"$[0].{name}", dtype)

    def is_missing_or_mistyped(name: str) -> Column:
        actual_type = schema_of_variant(get_field(name, "variant"))
        return ~actual_type.eqNullSafe(PAYLOAD_SCHEMA[name].upper())

    is_well_formed = try_variant_get("_json", "$[1]", "bigint").eqNullSafe(sentinel)
    reason = coalesce(
        when(col("payload").isNull(), "no_payload"),
        when(~is_well_formed, "malformed_json"),
        *(
            when(is_missing_or_mistyped(name), f"no_valid_{name}")
            for name in REQUIRED_FIELDS
        ),
        when(~get_field("op", "string").isin(*OPERATIONS), "unknown_op"),
    )
    event = struct(
        *(get_field(name, dtype).alias(name) for name, dtype in PAYLOAD_SCHEMA.items())
    )
    typed_event = col("event").withField(
        "event_timestamp", expr(timestamp_sql("event.event_timestamp"))
    )
    return (
        messages.withColumn("_json", wrapped)
        .withColumns({"event": event, "reason": reason})
        .select(*messages.columns, typed_event.alias("event"), "reason")
    )
