"""Jobs that rebuild the marts, individually or in one run without data quality checks."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from martworks.functions.money import total
from martworks.models import marts, reports
from martworks.models.staging import CUSTOMERS, ORDER_ITEMS, ORDERS
from martworks.operators.metrics import validate_names
from martworks.operators.summaries import union_all, build_summary_row
from martworks.plans.staging import EXTRACT_MODELS, publish_extracts
from martworks.session import run_concurrently
from martworks.sources import Sources
from martworks.storage import Warehouse

DIM_CUSTOMERS = "marts.dim_customers"
DIM_PRODUCTS = "marts.dim_products"
FCT_DAILY_SALES = "marts.fct_daily_sales"


def customer_mart(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the customer mart from `warehouse_dir` if given, otherwise build it from the sources."""
    if warehouse_dir is not None:
        return Warehouse(spark, warehouse_dir).read(DIM_CUSTOMERS)
    return marts.dim_customers(
        CUSTOMERS.read(spark, sources), ORDERS.read(spark, sources)
    )


def sales_mart(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the sales mart from `warehouse_dir` if given, otherwise build it from the sources."""
    if warehouse_dir is not None:
        return Warehouse(spark, warehouse_dir).read(FCT_DAILY_SALES)
    return marts.fct_daily_sales(
        ORDERS.read(spark, sources), ORDER_ITEMS.read(spark, sources)
    )


def product_mart(spark: SparkSession, sources: Sources) -> DataFrame:
    """Build the product dimension from the sources."""
    return marts.dim_products(
        ORDERS.read(spark, sources), ORDER_ITEMS.read(spark, sources)
    )


def relation(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None, name: str
) -> DataFrame:
    """Read a published relation if `warehouse_dir` is set, otherwise build it from the sources."""
    if warehouse_dir is not None:
        relations = Warehouse(spark, warehouse_dir).attach()
        validate_names("relation", [name], relations)
        return relations[name]
    readers = {model.name: model.read for model in EXTRACT_MODELS} | {
        "dim_customers": customer_mart,
        "dim_products": product_mart,
        "fct_daily_sales": sales_mart,
    }
    validate_names("relation", [name], readers)
    return readers[name](spark, sources)


def build_relations_from_sources(
    spark: SparkSession, sources: Sources
) -> dict[str, DataFrame]:
    """Build the staged extracts and customer and sales marts from the sources, keyed by name."""
    staged_dfs = {model.name: model.read(spark, sources) for model in EXTRACT_MODELS}
    return staged_dfs | build_mart_relations(staged_dfs)


def build_mart_relations(
    staged_dfs: Mapping[str, DataFrame | marts.PreaggregatedLines],
) -> dict[str, DataFrame]:
    """Build the customer and sales marts from the staging relations, keyed by name."""
    orders = staged_dfs["stg_orders"]
    return {
        "dim_customers": marts.dim_customers(staged_dfs["stg_customers"], orders),
        "fct_daily_sales": marts.fct_daily_sales(orders, staged_dfs["stg_order_items"]),
    }


def write_marts(
    warehouse: Warehouse, mart_dfs: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite and publish the marts concurrently, and return the stored tables by name."""
    steps = [
        partial(warehouse.rebuild, f"marts.{name}", df) for name, df in mart_dfs.items()
    ]
    return dict(zip(mart_dfs, run_concurrently(warehouse.spark, *steps), strict=True))


def prepare_warehouse_with_marts(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None, *mart_names: str
) -> Warehouse:
    """Return the warehouse for a job that only reads stored marts.

    If `warehouse_dir` is None, the named marts are first built in a scratch warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        builders = {DIM_CUSTOMERS: customer_mart, FCT_DAILY_SALES: sales_mart}
        steps = [
            partial(warehouse.table(n).write, builders[n](spark, sources))
            for n in mart_names
        ]
        run_concurrently(spark, *steps)
    return warehouse


def dim_customers(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer mart: order count, completed spend, and first and latest order time."""
    return Warehouse(spark, warehouse_dir).rebuild(
        DIM_CUSTOMERS, customer_mart(spark, sources)
    )


def dim_products(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the product mart: most common name and category, sales, first/latest order time."""
    return Warehouse(spark, warehouse_dir).rebuild(
        DIM_PRODUCTS, product_mart(spark, sources)
    )


def fct_daily_sales(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the sales mart: orders, units and revenue per day and category, newest day first."""
    sales_df = Warehouse(spark, warehouse_dir).rebuild(
        FCT_DAILY_SALES, sales_mart(spark, sources)
    )
    return marts.sort_newest_first(sales_df)


def direct_elt_run(
    spark: SparkSession, sources: Sources, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish staging, rebuild the customer and sales marts, and print a sample of each mart.

    No data quality checks are run. Returns the row count and monetary total of each of the five
    relations.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    relations = publish_extracts(warehouse, sources)
    relations |= write_marts(warehouse, build_mart_relations(relations))
    reports.top_customers(relations["dim_customers"]).show()
    reports.recent_category_sales(relations["fct_daily_sales"]).show()

    amount_cols = {
        "stg_customers": lit(0),
        "stg_orders": "total_amount",
        "stg_order_items": "subtotal",
        "dim_customers": "lifetime_spend",
        "fct_daily_sales": "net_revenue",
    }
    return union_all(
        build_summary_row(
            df,
            relation=name,
            row_count=count("*"),
            amount_total=total(amount_cols[name]),
        )
        for name, df in relations.items()
    )
