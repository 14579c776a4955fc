"""Column expression helpers shared by the text operators."""

from collections.abc import Callable, Iterator
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    log2,
    nvl,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ROW_BATCH_SIZE = 256


def text_or_empty(text_col: str | Column) -> Column:
    """Replace null text with the empty string."""
    return coalesce(text_col, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark re-evaluates an expression at every reference, and for every element inside a lambda,
    which makes iterating over the words of a text quadratic.
    """
    return transform(array(value), lambda x: body(x))[0]


def sequence_from_one(stop: Column, step: Column | int = 1) -> Column:
    """Return the array 1, 1 + step, ... up to `stop` inclusive, or an empty array if `stop` < 1."""
    return when(stop >= 1, sequence(lit(1), stop, lit(step))).otherwise(array())


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending to an array would be quadratic."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step - 1)
        return transform(sums, lambda x, i: x + nvl(get(sums, i - offset), lit(0)))

    def scan(items: Column) -> Column:
        n_steps = ceil(log2(F.size(items) + 1)).cast("int")
        return aggregate(sequence_from_one(n_steps), items, add_shifted)

    return let(values, scan)


def word_windows(words: Column, size: int, step: int = 1) -> Column:
    """Return space-joined sliding windows of `size` words; shorter non-empty input yields one.

    `words` must be a column reference or bound by `let`. Elements are fetched individually because
    `slice` copies the whole array inside a lambda.
    """

    def build_window(start: Column) -> Column:
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(-1, size - 1))
        )

    last_start = greatest(F.size(words) - size + 1, least(F.size(words), lit(1)))
    return transform(sequence_from_one(last_start, step), build_window)


def apply_row_udf(func: Callable[..., Any], return_type: str, *cols: Column) -> Column:
    """Apply `func` row by row in an Arrow UDF, converting one small slice to Python at a time.

    `return_type` is a DDL type string. For a struct type, `func` returns a tuple.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                fields = batch.slice(start, _ROW_BATCH_SIZE).flatten()
                yield pa.array(
                    list(map(func, *(field.to_pylist() for field in fields))),
                    arrow_type,
                )

    return apply(struct(*(col.alias(f"_{i}") for i, col in enumerate(cols))))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct to `df` as columns, replacing any with the same names.

    The struct passes through a generator (`explode`), so downstream filters and projections read
    its fields instead of recomputing it.
    """
    temp_col = f"results_{uuid4().hex}"
    staged = df.select("*", explode(array(struct_col)).alias(temp_col))
    return (
        staged.drop(*staged.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
