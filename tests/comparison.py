"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from martworks.sources import SCHEMAS


def run_sql(sql: str, source_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over the raw tables in `source_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def get_executed_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final plan once `df` has been collected."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows scanned when `df` was collected. Requires a single scan and no shuffle."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def _normalize_value(value: object) -> object:
    """Convert lists to tuples and floats to 13-digit strings, which also makes NaNs compare equal."""
    if isinstance(value, list):
        return tuple(value)
    return f"{value + 0.0:.13g}" if isinstance(value, float) else value


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs are equal as multisets, reporting a few differing rows on failure."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows: {sorted(extra, key=str)[:3]}; "
        f"{missing.total()} missing rows: {sorted(missing, key=str)[:3]}"
    )


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql: str, source_dir: str | Path
) -> None:
    """Assert that `actual` has the same columns, types and rows as the result of `sql`."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(sql, source_dir)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} is not {expected.schema}"
    assert_same_rows(actual, expected)
