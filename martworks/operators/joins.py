"""Join helpers optimized for small lookup tables and skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from martworks.storage import materialize

# Maximum row count and key size for a broadcast hint: about 10 MB in total.
BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_KEY_BYTES = 100

# Maximum number of keys pushed down to a scan as literals. They are split into short IN lists
# because Parquet skips pages using only the min and max of a longer list.
MAX_PUSHDOWN_KEYS = 500
_IN_LIST_SIZE = 10


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a narrow lookup and hint a broadcast if it has at most `BROADCAST_MAX_ROWS` rows.

    Intended for aggregates of a large table, which Spark would otherwise detect as small only after
    shuffling the other side of the join.
    """
    lookup = materialize(lookup)
    return broadcast(lookup) if lookup.count() <= BROADCAST_MAX_ROWS else lookup


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join `df`, whose join key may be skewed, to a lookup that has few rows per key.

    Spark broadcasts the lookup if its measured size is small. Otherwise adaptive query execution
    splits the skewed partitions of `df`, but only when both sides come directly from a shuffle. A
    lookup that was just grouped by the key would keep that partitioning and prevent the split;
    joining with `<=>` forces a separate shuffle for it. Null keys still never match.
    """
    lookup = lookup.filter(col(key).isNotNull()).withColumnRenamed(key, "_lookup_key")
    on = col(key).eqNullSafe(col("_lookup_key"))
    return df.join(lookup, on if where is None else on & where, how).drop("_lookup_key")


def filter_by_batch_keys(
    df: DataFrame, batch: DataFrame, key: str, *extra_cols: str
) -> DataFrame:
    """Filter a large table to the keys present in a batch that has few rows per key.

    Batch statistics are computed eagerly, so the batch should be cheap to read. A small set of
    integer keys is pushed down as IN predicates, so only matching pages of a sorted table are read.
    Otherwise the min/max key range is pushed down, and a small batch is broadcast to avoid
    shuffling the table.

    `extra_cols` are joined in from the batch. They must be narrow and require unique batch keys.
    """
    keys = batch.select(key)
    key_bytes = coalesce(F.max(octet_length(col(key).cast("string"))), lit(0))
    low, high, count, max_bytes = keys.agg(
        F.min(key), F.max(key), F.count(key), key_bytes
    ).first()
    if count <= MAX_PUSHDOWN_KEYS and isinstance(low, int):
        values = [str(row[0]) for row in keys.dropna().collect()]
        chunks = (
            ", ".join(values[i : i + _IN_LIST_SIZE])
            for i in range(0, count, _IN_LIST_SIZE)
        )
        df = df.filter(" OR ".join(f"`{key}` IN ({chunk})" for chunk in chunks))
        if not extra_cols:
            return df
    else:
        df = df.filter(col(key).between(low, high))
    lookup = batch.select(key, *extra_cols)
    lookup = (
        broadcast(lookup)
        if count <= BROADCAST_MAX_ROWS and max_bytes <= BROADCAST_MAX_KEY_BYTES
        else lookup
    )
    return lookup_join(df, lookup, key, "inner" if extra_cols else "left_semi")
