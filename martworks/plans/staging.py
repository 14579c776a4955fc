"""Jobs that publish the staging views and run ad hoc SQL against published relations."""

import logging

from pyspark.sql import DataFrame, SparkSession

from martworks.models import changes, staging
from martworks.models.staging import StagingModel
from martworks.operators.summaries import union_all
from martworks.plans.landing import file_orders, order_lake
from martworks.sources import SCHEMAS, Sources, read_source, source_path
from martworks.sources.lake import FOLDER_COLUMNS, LAKE_SCHEMA, OrderLake
from martworks.storage import Warehouse

log = logging.getLogger(__name__)

EXTRACT_MODELS = (staging.CUSTOMERS, staging.ORDERS, staging.ORDER_ITEMS)

CATEGORY_REVENUE_QUERY = """
    SELECT category, CAST(sum(subtotal) AS DECIMAL(38, 2)) AS gross_revenue
    FROM stg_order_items
    GROUP BY category
"""


def publish_model(
    warehouse: Warehouse,
    sources: Sources,
    model: StagingModel,
    query: str | None = None,
) -> DataFrame:
    """Publish a model's source in `raw`, with its declared schema, and its view in `staging`."""
    raw_table = f"raw.{model.source}"
    path = source_path(warehouse.spark, sources, model.source)
    warehouse.publish_files(raw_table, path, SCHEMAS[model.source])
    return warehouse.publish_view(
        f"staging.{model.name}", raw_table, query or model.query()
    )


def publish_extracts(warehouse: Warehouse, sources: Sources) -> dict[str, DataFrame]:
    """Publish staged customers, orders and line items, and return the views by name."""
    return {
        model.name: publish_model(warehouse, sources, model) for model in EXTRACT_MODELS
    }


def publish_lake_orders(
    warehouse: Warehouse,
    lake: OrderLake | None = None,
    model: StagingModel = staging.LAKE_ORDERS,
) -> DataFrame:
    """Publish a staging view over a lake (the warehouse's own by default) without writing to it.

    Filtering on `order_year` and `order_month` enables partition pruning.
    """
    raw_table = f"raw.{model.source}"
    lake = lake or order_lake(warehouse)
    warehouse.publish_files(raw_table, lake.path, LAKE_SCHEMA, FOLDER_COLUMNS)
    return warehouse.publish_view(f"staging.{model.name}", raw_table, model.query())


def publish_order_state(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Publish a view of each order's current state, based on its latest CDC event."""
    return publish_model(
        warehouse, sources, staging.CURRENT_ORDER_STATE, changes.CURRENT_STATE_QUERY
    )


def _stage_model(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None,
    model: StagingModel,
) -> DataFrame:
    for col_stats in model.unreadable_values(
        read_source(spark, sources, model.source)
    ).collect():
        level = logging.WARNING if col_stats.unreadable else logging.INFO
        message = "%(relation)s.%(column_name)s: %(unreadable)d unreadable values"
        log.log(level, message, col_stats.asDict())
    return publish_model(Warehouse(spark, warehouse_dir), sources, model)


def stg_customers(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish customers with lowercased emails and parsed timestamps; log parse failure counts."""
    return _stage_model(spark, sources, warehouse_dir, staging.CUSTOMERS)


def stg_orders(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish orders with parsed timestamps and decimal amounts; log parse failure counts."""
    return _stage_model(spark, sources, warehouse_dir, staging.ORDERS)


def stg_order_items(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish line items with decimal amounts; log parse failure counts."""
    return _stage_model(spark, sources, warehouse_dir, staging.ORDER_ITEMS)


def stg_lake_orders(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the orders to the lake and publish it, with year and month as partition columns."""
    warehouse = Warehouse(spark, warehouse_dir)
    file_orders(warehouse, read_source(spark, sources, "raw_orders"))
    return publish_lake_orders(warehouse)


def cdc_current_state(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each order's current state from the CDC log, treating deletes as soft deletes."""
    return publish_order_state(Warehouse(spark, warehouse_dir), sources)


def staging_unreadable_values(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count the missing and unparseable values in each typed staging column."""
    return union_all(
        model.unreadable_values(read_source(spark, sources, model.source))
        for model in EXTRACT_MODELS
    )


def adhoc_sql(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str | None = None,
    sql: str = CATEGORY_REVENUE_QUERY,
) -> DataFrame:
    """Publish the staging views that `sql` references and run it. Defaults to revenue by category.

    The query can also read files directly, as in ``FROM parquet.`/path/raw_orders.parquet` ``, and
    any other relation published in the given warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.attach()
    for model in EXTRACT_MODELS:
        if model.name in sql.lower():
            publish_model(warehouse, sources, model)
    return spark.sql(sql)
