"""Semantic layer: business metrics defined once and computed consistently across dimensions."""

import tomllib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from martworks.functions.money import TOTAL_TYPE, safe_divide
from martworks.functions.times import period_start, timestamp_literal


@dataclass(frozen=True)
class Count:
    """A measure that counts the rows where a SQL expression is not null."""

    expression: str
    result_type = "bigint"

    def aggregate(self) -> Column:
        """Return the aggregate expression for this measure."""
        return count(expr(self.expression))


@dataclass(frozen=True)
class Sum:
    """A measure that sums a SQL expression. The result is null only if all values are null.

    If `result_type` is None, the result keeps the type Spark infers for the sum.
    """

    expression: str
    result_type: str | None = TOTAL_TYPE

    def aggregate(self) -> Column:
        """Return the aggregate expression for this measure."""
        return F.sum(expr(self.expression))


@dataclass(frozen=True)
class Simple:
    """A metric that exposes a single measure."""

    measure: str
    label: str = ""


@dataclass(frozen=True)
class Ratio:
    """The ratio of two metrics, computed after aggregation; null if the denominator is 0."""

    numerator: str
    denominator: str
    label: str = ""


@dataclass(frozen=True)
class SemanticModel:
    """The entities, dimensions, measures and metrics defined on a table."""

    entities: Sequence[str]
    dimensions: Sequence[str]
    time_dimension: str
    measures: Mapping[str, Count | Sum]
    metrics: Mapping[str, Simple | Ratio]

    def __post_init__(self) -> None:
        seen_metrics = []
        for name, metric in self.metrics.items():
            if isinstance(metric, Simple):
                validate_names("measure", [metric.measure], self.measures)
            else:
                validate_names(
                    "earlier metric",
                    [metric.numerator, metric.denominator],
                    seen_metrics,
                )
            seen_metrics.append(name)

    def with_dimensions(self, *names: str) -> "SemanticModel":
        """Return a copy of the model with additional dimensions, for use on joined data."""
        return replace(self, dimensions=[*self.dimensions, *names])

    def query(
        self,
        df: DataFrame,
        metrics: Sequence[str] = (),
        group_by: Sequence[str] = (),
        grains: Sequence[str] = (),
        where: Column | str | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Compute `metrics` (default: all), grouped by the entities and dimensions in `group_by`.

        `grains` also groups by time and adds the `grain` and `period_start` columns. The input is
        scanned once for all grains, since measures roll up from daily aggregates. `where` filters
        the input; `start` (inclusive) and `end` (exclusive) filter on the time dimension.
        """
        validate_names(
            "entity or dimension", group_by, [*self.entities, *self.dimensions]
        )
        df = self._filtered(df, where, start, end)
        if not grains:
            return self._measured(df, group_by).select(
                *group_by, *self._columns(metrics)
            )

        periods = [
            struct(
                lit(g).alias("grain"), period_start("date_day", g).alias("period_start")
            )
            for g in dict.fromkeys(grains)
        ]
        keys = ["grain", "period_start", *group_by]
        return (
            self._measured(df, [self._day(), *group_by])
            .select(inline(array(*periods)), *group_by, *self.measures)
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in self.measures))
            .select(*keys, *self._columns(metrics))
        )

    def query_calendar(
        self,
        df: DataFrame,
        calendar: DataFrame,
        metrics: Sequence[str] = (),
        where: Column | str | None = None,
    ) -> DataFrame:
        """Compute metrics for every `date_day` in `calendar`. Measures are 0 on empty days."""
        daily = self._measured(self._filtered(df, where), [self._day()])
        joined = calendar.join(
            daily.withColumn("_active", lit(True)), "date_day", "left"
        )
        has_data = col("_active")
        filled_cols = {
            name: when(has_data, col(name)).otherwise(0) for name in self.measures
        }
        return joined.withColumns(filled_cols).select(
            "date_day", *self._columns(metrics)
        )

    def _day(self) -> Column:
        return to_date(self.time_dimension).alias("date_day")

    def _filtered(
        self,
        df: DataFrame,
        where: Column | str | None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        if start is not None:
            df = df.filter(col(self.time_dimension) >= timestamp_literal(start))
        if end is not None:
            df = df.filter(col(self.time_dimension) < timestamp_literal(end))
        return df if where is None else df.filter(where)

    def _measured(self, df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
        measures = [
            measure.aggregate().alias(name) for name, measure in self.measures.items()
        ]
        return df.groupBy(*keys).agg(*measures)

    def _columns(self, names: Sequence[str]) -> list[Column]:
        validate_names("metric", names, self.metrics)
        return [self._column(name).alias(name) for name in names or self.metrics]

    def _column(self, name: str) -> Column:
        metric = self.metrics[name]
        if isinstance(metric, Ratio):
            return safe_divide(
                self._column(metric.numerator), self._column(metric.denominator)
            )
        measure = col(metric.measure)
        result_type = self.measures[metric.measure].result_type
        return measure.cast(result_type) if result_type else measure


def _validate_fields(
    label: str, config: Mapping[str, Any], required: list[str], *optional: str
) -> None:
    validate_names(f"field of {label}", config, [*required, *optional])
    if missing := [name for name in required if name not in config]:
        raise ValueError(f"The {label} lacks {', '.join(missing)}")


def _parse_measure(name: str, config: Mapping[str, str]) -> Count | Sum:
    if "count" in config:
        _validate_fields(f"measure {name}", config, ["count"])
        return Count(config["count"])
    _validate_fields(f"measure {name}", config, ["sum"], "count", "type")
    return Sum(config["sum"], config.get("type"))


def _parse_metric(name: str, config: Mapping[str, str]) -> Simple | Ratio:
    if "measure" in config:
        _validate_fields(f"metric {name}", config, ["measure"], "label")
        return Simple(**config)
    _validate_fields(
        f"metric {name}", config, ["numerator", "denominator"], "measure", "label"
    )
    return Ratio(**config)


def parse_semantic_models(toml: str) -> dict[str, tuple[str, SemanticModel]]:
    """Parse TOML text into a mapping of model name to (relation name, semantic model)."""
    models = {}
    for name, config in tomllib.loads(toml).items():
        required = ["relation", "time_dimension", "measures", "metrics"]
        _validate_fields(f"model {name}", config, required, "entities", "dimensions")
        models[name] = config["relation"], SemanticModel(
            config.get("entities", []),
            config.get("dimensions", []),
            config["time_dimension"],
            {
                key: _parse_measure(key, value)
                for key, value in config["measures"].items()
            },
            {
                key: _parse_metric(key, value)
                for key, value in config["metrics"].items()
            },
        )
    return models


def validate_names(
    label: str, names: Collection[str], allowed: Collection[str]
) -> None:
    """Raise `ValueError` for the first name not in `allowed`, listing the valid choices."""
    for name in names:
        if name not in allowed:
            raise ValueError(
                f"Unknown {label} {name!r}; choose from {', '.join(allowed)}"
            )
