"""Data quality checks. A check passes if it finds no violating rows.

Only `NotNull` fails on nulls, so each issue is reported once.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import Formatter
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from martworks.operators.joins import lookup_join
from martworks.operators.summaries import aggregate_to_rows, union_all

Relations = Mapping[str, DataFrame]


class ChecksFailedError(RuntimeError):
    """Raised when enforced checks have violations."""


@dataclass(frozen=True)
class Check(ABC):
    """An expectation about one column of a named relation. Subclasses set `kind`."""

    relation: str
    column: str

    def needs(self) -> set[str]:
        """Return the names of the relations this check depends on."""
        return {self.relation}

    @abstractmethod
    def violations(self, relations: Relations) -> DataFrame:
        """Return one row per violation."""

    def failures(self, relations: Relations) -> DataFrame:
        """Return a single row with the violation count in `failures`."""
        return self.violations(relations).agg(count("*").alias("failures"))


@dataclass(frozen=True)
class RowCheck(Check):
    """A row-level check. All row-level checks on a relation share one scan."""

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for violating rows and false or null otherwise."""

    def violations(self, relations: Relations) -> DataFrame:
        return relations[self.relation].filter(self.broken())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    kind = "not_null"

    def broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that the column contains only the listed values."""

    values: Sequence[Any]
    kind = "accepted_values"

    def broken(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Rule(RowCheck):
    """A named business rule that fails for rows matching the SQL condition `broken_if`."""

    kind: str
    broken_if: str

    def broken(self) -> Column:
        return expr(self.broken_if)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count `occurrences` of each non-null value. Checks share this plan to reuse its shuffle."""
    non_null_df = df.filter(col(column).isNotNull())
    return non_null_df.groupBy(column).agg(count("*").alias("occurrences"))


@dataclass(frozen=True)
class Unique(Check):
    """Check for duplicates. Each violation is a duplicated value with its `occurrences` count."""

    kind = "unique"

    def violations(self, relations: Relations) -> DataFrame:
        counts = _value_counts(relations[self.relation], self.column)
        return counts.filter(col("occurrences") > 1)


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: every value must exist in `parent_column` of `parent`."""

    parent: str
    parent_column: str
    kind = "relationships"

    def needs(self) -> set[str]:
        return {self.relation, self.parent}

    def violations(self, relations: Relations) -> DataFrame:
        child_df = self._children(relations)
        parent_keys = self._known(relations)
        return lookup_join(child_df, parent_keys, self.column, "left_anti")

    def failures(self, relations: Relations) -> DataFrame:
        """Count orphaned rows, pre-aggregating by foreign key so each value is joined once."""
        counts = _value_counts(relations[self.relation], self.column)
        orphans = counts.join(self._known(relations), self.column, "left_anti")
        return orphans.agg(coalesce(F.sum("occurrences"), lit(0)).alias("failures"))

    def _children(self, relations: Relations) -> DataFrame:
        return relations[self.relation].filter(col(self.column).isNotNull())

    def _known(self, relations: Relations) -> DataFrame:
        """Return distinct parent keys. The count filter keeps the plan the same as `Unique`'s."""
        counts = _value_counts(relations[self.parent], self.parent_column)
        return (
            counts.filter(col("occurrences") > 0)
            .select(self.parent_column)
            .toDF(self.column)
        )


@dataclass(frozen=True)
class Assertion(Check):
    """A SQL `query` that returns violations. Reference relations in braces: `{stg_orders}`."""

    kind: str
    query: str

    def needs(self) -> set[str]:
        return {self.relation, *self._named()}

    def violations(self, relations: Relations) -> DataFrame:
        spark = relations[self.relation].sparkSession
        return spark.sql(
            self.query, **{name: relations[name] for name in self._named()}
        )

    def _named(self) -> set[str]:
        return {name for _, name, _, _ in Formatter().parse(self.query) if name}


def parse_check(config: Mapping[str, Any]) -> Check:
    """Build a check from a config file entry.

    A custom `kind` produces an `Assertion` if the entry has a `query`, and a `Rule` otherwise.
    """
    fields = dict(config)
    for check_cls in (NotNull, AcceptedValues, Unique, Relationship):
        if fields["kind"] == check_cls.kind:
            del fields["kind"]
            return check_cls(**fields)
    return Assertion(**fields) if "query" in fields else Rule(**fields)


def run_checks(
    relations: Relations, suite: Sequence[Check], count_rows: bool = False
) -> DataFrame:
    """Return one row per check with its `failures` count and `passed` flag, using a single query.

    `count_rows` adds `row_count`: the number of rows a `RowCheck` evaluated, null for other checks.
    """
    if not suite:
        raise ValueError("The suite has no checks")
    if missing := set().union(*(check.needs() for check in suite)) - relations.keys():
        raise ValueError(
            f"Checks need relations that are missing: {', '.join(sorted(missing))}"
        )

    results, row_check_aggs = [], defaultdict(list)
    for check in suite:
        if isinstance(check, RowCheck):
            result = _build_result_struct(check, count_if(check.broken()), count("*"))
            row_check_aggs[check.relation].append(result)
        else:
            result = _build_result_struct(
                check, col("failures"), lit(None).cast("bigint")
            )
            results.append(check.failures(relations).select(inline(array(result))))
    results += [
        aggregate_to_rows(relations[name], aggs)
        for name, aggs in row_check_aggs.items()
    ]
    report = union_all(results).withColumn("passed", col("failures") == 0)
    return report if count_rows else report.drop("row_count")


def format_check_result(result: Row) -> str:
    """Format a report row as a line of text."""
    return (
        f"{result.relation}.{result.column_name} {result.check_type}: {result.failures}"
    )


def format_failed_checks(report: DataFrame | Sequence[Row]) -> list[str]:
    """Return one line of text per failed check. An empty list means the suite passed."""
    results = report.collect() if isinstance(report, DataFrame) else report
    return sorted(
        format_check_result(result) for result in results if not result.passed
    )


def enforce_checks(relations: Relations, suite: Sequence[Check]) -> dict[str, int]:
    """Run the whole suite and raise `ChecksFailedError` if any check fails.

    Returns the row count of each relation that has a `RowCheck`, computed in the same scan.
    """
    report = run_checks(relations, suite, count_rows=True).collect()
    if failed := format_failed_checks(report):
        raise ChecksFailedError("; ".join(failed))
    return {row.relation: row.row_count for row in report if row.row_count is not None}


def _build_result_struct(check: Check, failures: Column, row_count: Column) -> Column:
    return struct(
        lit(check.relation).alias("relation"),
        lit(check.kind).alias("check_type"),
        lit(check.column).alias("column_name"),
        failures.alias("failures"),
        row_count.alias("row_count"),
    )
