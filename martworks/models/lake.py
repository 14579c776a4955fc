"""Data quality audit for an orders data lake partitioned by month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, month, year

from martworks.functions.money import total

_PARTITION_COLUMNS = ("order_year", "order_month")


def audit_partitions(orders: DataFrame) -> DataFrame:
    """Return totals and anomaly counts for each monthly partition of the staged lake.

    The lake is scanned once. Rows are pre-aggregated by order and partition, so a heavily
    duplicated order does not cause skew.
    """
    order_date = col("order_date")
    in_wrong_partition = (year(order_date) != col("order_year")) | (
        month(order_date) != col("order_month")
    )
    order_partition_stats = orders.groupBy("order_id", *_PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        count_if(order_date.isNull()).alias("undated_rows"),
        count_if(in_wrong_partition).alias("misfiled_rows"),
        F.sum("total_amount").alias("amount"),
    )
    in_multiple_partitions = count("order_id").over(Window.partitionBy("order_id")) > 1
    return (
        order_partition_stats.withColumn("is_shared", in_multiple_partitions)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.sum("row_count").alias("row_count"),
            count("order_id").alias("orders"),
            F.sum("undated_rows").alias("undated_rows"),
            F.sum("misfiled_rows").alias("misfiled_rows"),
            count_if("is_shared").alias("shared_orders"),
            total("amount").alias("gross_amount"),
        )
    )
