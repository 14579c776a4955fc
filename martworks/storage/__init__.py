"""Storage layer: versioned tables, the warehouse catalog and scratch space."""

from martworks.storage.ledger import KeyedLedger, Ledger
from martworks.storage.scratch import materialize, materialized
from martworks.storage.table import Draft, MissingTableError, Table
from martworks.storage.warehouse import Warehouse

__all__ = [
    "Draft",
    "KeyedLedger",
    "Ledger",
    "MissingTableError",
    "Table",
    "Warehouse",
    "materialize",
    "materialized",
]
