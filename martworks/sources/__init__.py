"""Warehouse data sources: raw extracts, the order lake, change logs and databases."""

from martworks.sources.raw import (
    SCHEMAS,
    Sources,
    no_rows,
    read_source,
    source_path,
    stream_source,
)

__all__ = [
    "SCHEMAS",
    "Sources",
    "no_rows",
    "read_source",
    "source_path",
    "stream_source",
]
