"""Streaming jobs that upsert order deliveries and validate them on arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from martworks.functions.money import total
from martworks.functions.parsing import parse_money
from martworks.models.quality import validate_deliveries
from martworks.models.staging import ORDERS
from martworks.operators.joins import filter_by_batch_keys
from martworks.operators.latest import get_latest_per_key
from martworks.sources import Sources, read_source
from martworks.storage import KeyedLedger, Warehouse, materialized
from martworks.streaming.runner import (
    CATCH_UP,
    Pace,
    add_to_totals,
    append_batch,
    run_stream,
)

LIVE_ORDERS = "live.fct_orders"
ACCEPTED_DELIVERIES = "staging.accepted_deliveries"
REJECTED_DELIVERIES = "quarantine.rejected_deliveries"
DELIVERY_VALIDATION_RESULTS = "audit.delivery_verdicts"


def stream_orders_upsert(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert each order's latest delivery, including late rows that a high watermark would miss."""
    warehouse = Warehouse(spark, warehouse_dir)
    orders = KeyedLedger(warehouse, LIVE_ORDERS, "order_id")

    def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
        staged = ORDERS.stage(deliveries, "delivered_at")
        return get_latest_per_key(staged, "order_id", ["delivered_at"])

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        orders.change(updates, batch_id)
        orders.publish()

    source_name = "raw_order_deliveries"
    run_stream(
        warehouse,
        "fct_orders",
        sources,
        source_name,
        upsert_batch,
        pace,
        get_latest_deliveries,
    )
    return orders.read()


def stream_order_validation(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Stage valid orders, quarantine invalid ones, and count both per delivery.

    The customer source is read once at startup. Each batch looks up only its own customer IDs.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    audit_table = warehouse.table(DELIVERY_VALIDATION_RESULTS)
    keys = ["delivered_at", "verdict"]
    known_customers = warehouse.table(
        "state.known_customers", sort_by=["customer_id"], ranged=True
    )
    known_customers.write(
        read_source(spark, sources, "raw_customers").select("customer_id").distinct()
    )

    def process_batch(deliveries: DataFrame, batch_id: int) -> None:
        customer_ids = deliveries.select("customer_id").distinct()
        customers = filter_by_batch_keys(
            known_customers.read(), customer_ids, "customer_id"
        )
        with materialized(validate_deliveries(deliveries, customers)) as validated:
            is_valid = col("verdict") == "accepted"
            staged = ORDERS.stage(validated.filter(is_valid), "delivered_at")
            append_batch(warehouse, ACCEPTED_DELIVERIES, staged, batch_id)
            append_batch(
                warehouse, REJECTED_DELIVERIES, validated.filter(~is_valid), batch_id
            )
            counts = validated.groupBy(*keys).agg(
                count("*").alias("row_count"),
                total(parse_money("total_amount")).alias("amount"),
            )
            add_to_totals(audit_table, counts, keys, batch_id)
        warehouse.publish_table(DELIVERY_VALIDATION_RESULTS)

    run_stream(
        warehouse,
        "delivery_verdicts",
        sources,
        "raw_order_deliveries",
        process_batch,
        pace,
    )
    return audit_table.read()
