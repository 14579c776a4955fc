"""Staging models that rename and cast raw columns without filtering or deduplicating rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, struct

from martworks.functions.parsing import cents_sql, money_sql, timestamp_sql
from martworks.operators.summaries import aggregate_to_rows
from martworks.sources import Sources, read_source


@dataclass(frozen=True)
class StagingModel:
    """A staging relation: its source and a SQL expression per column (None keeps the raw column).

    The same definition is used for batch, streaming and the catalog view. `parsed` lists the
    columns whose unparseable raw values become null.
    """

    name: str
    source: str
    columns: Mapping[str, str | None]
    parsed: Sequence[str]

    def stage(self, raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Stage a DataFrame with the source schema, also keeping the raw `passthrough_cols`."""
        return raw_df.selectExpr(*self._select_list(), *passthrough_cols)

    def read(self, spark: SparkSession, sources: Sources) -> DataFrame:
        """Read the source and stage it."""
        return self.stage(read_source(spark, sources, self.source))

    def query(self, source: str = "source") -> str:
        """Return the model as a SQL query."""
        return f"SELECT {', '.join(self._select_list())} FROM {source}"

    def unreadable_values(self, raw_df: DataFrame) -> DataFrame:
        """Count source nulls and unparseable values for each parsed column."""
        counts = [
            struct(
                lit(self.name).alias("relation"),
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                (count("*") - count(name)).alias("missing"),
                (count(name) - count(expr(self.columns[name]))).alias("unreadable"),
            )
            for name in self.parsed
        ]
        return aggregate_to_rows(raw_df, counts)

    def _select_list(self) -> list[str]:
        return [
            f"{sql} AS {name}" if sql else name for name, sql in self.columns.items()
        ]


CUSTOMERS = StagingModel(
    "stg_customers",
    "raw_customers",
    {
        "customer_id": None,
        "customer_name": "name",
        "email": "lower(email)",
        "country": None,
        "created_at": timestamp_sql("created_at"),
    },
    parsed=["created_at"],
)

ORDERS = StagingModel(
    "stg_orders",
    "raw_orders",
    {
        "order_id": None,
        "customer_id": None,
        "order_date": timestamp_sql("order_date"),
        "status": None,
        "total_amount": money_sql("total_amount"),
    },
    parsed=["order_date", "total_amount"],
)

ORDER_ITEMS = StagingModel(
    "stg_order_items",
    "raw_order_items",
    {
        "order_item_id": None,
        "order_id": None,
        "product_id": None,
        "product_name": None,
        "category": None,
        "unit_price": money_sql("unit_price"),
        "quantity": None,
        "subtotal": money_sql("subtotal"),
    },
    parsed=["unit_price", "subtotal"],
)

# Order items with `subtotal` in cents, which are cheaper to sum and store than wide decimals.
STG_ORDER_ITEMS_CENTS = replace(
    ORDER_ITEMS, columns={**ORDER_ITEMS.columns, "subtotal": cents_sql("subtotal")}
)

LAKE_ORDERS = StagingModel(
    "stg_lake_orders",
    "order_lake",
    {**ORDERS.columns, "order_year": "year", "order_month": "month"},
    ORDERS.parsed,
)

# An externally managed data lake with the same layout.
EXTERNAL_LAKE_ORDERS = replace(
    LAKE_ORDERS, name="stg_external_orders", source="external_lake"
)

# Applied to the latest CDC event for each order.
CURRENT_ORDER_STATE = StagingModel(
    "stg_orders_cdc_current",
    "raw_cdc_events",
    {
        "order_id": None,
        "customer_id": None,
        "current_status": "status",
        "total_amount": None,
        "last_modified_at": timestamp_sql("event_timestamp"),
        "last_operation": "op",
    },
    parsed=[],
)
