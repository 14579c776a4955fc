"""Reference SQL that defines each job's expected output over the raw tables.

The jobs are optimized for scale: they pre-aggregate, split windows and run incrementally. The
`sql/<job>.sql` file next to a job is a straightforward reference implementation in DuckDB SQL,
which the tests compare the job against. A file may reference another job's result, or a relation
in `models/sql`, by its file name.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?$"
)

# Macros that cast raw values. SQL files call them on a column like ordinary SQL functions.
_SQL_MACROS = {
    "read_time": f"TRY_CAST(regexp_extract(<column>, '{_ISO_TIMESTAMP_PATTERN}') AS TIMESTAMP)",
    "read_money": (
        "TRY_CAST(round(TRY_CAST(<column>::VARCHAR AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2))"
    ),
}


def _expand_macros(sql: str) -> str:
    pattern = rf"({'|'.join(_SQL_MACROS)})\(([^()]+)\)"
    return re.sub(
        pattern, lambda match: _SQL_MACROS[match[1]].replace("<column>", match[2]), sql
    )


def _load_definition(name: str) -> str | None:
    for package in ("models", "plans", "streaming", "learning"):
        sql_file = files(f"martworks.{package}") / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return _expand_macros(sql_file.read_text("utf-8"))
    return None


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the definitions a query transitively depends on, in topological order."""
    dependencies = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
        if definition := _load_definition(name):
            dependencies |= _resolve_dependencies(definition) | {name: definition}
    return dependencies


def build_standalone_sql(sql: str) -> str:
    """Expand macros and inline dependencies as CTEs so the query reads only raw tables."""
    sql = _expand_macros(sql)
    if not (dependencies := _resolve_dependencies(sql)):
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def get_result_sql(job: Callable) -> str | None:
    """Return the reference query for a job run with default arguments, or None if it has none."""
    sql = _load_definition(job.__name__)
    return sql and build_standalone_sql(sql)
