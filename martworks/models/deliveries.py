"""Find order feed rows that a high-watermark incremental load would skip."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from martworks.functions.times import EPOCH, timestamp_literal
from martworks.operators.joins import broadcast_if_small, lookup_join


def find_rows_skipped_by_watermark(deliveries: DataFrame) -> DataFrame:
    """Return staged rows that are not newer than the high watermark of earlier deliveries.

    `reason` is `undated`, `at_watermark` or `older`. `is_update` distinguishes missed updates from
    late-arriving new orders. The first delivery is a full load, so none of its rows are skipped.
    """
    preceding = Window.orderBy("delivered_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max = coalesce(F.max("newest").over(preceding), timestamp_literal(EPOCH))
    watermarks = (
        deliveries.groupBy("delivered_at")
        .agg(F.max("order_date").alias("newest"))
        .select(
            "delivered_at",
            when(count("*").over(preceding) > 0, prior_max).alias("watermark"),
        )
    )
    first_delivered_at = F.min("delivered_at").over(Window.partitionBy("order_id"))
    orders = (
        deliveries.select("order_id", "delivered_at", "order_date")
        .distinct()
        .withColumn("is_update", col("delivered_at") > first_delivered_at)
    )
    order_date = col("order_date")
    watermark = col("watermark")
    reason = (
        when(order_date.isNull() & watermark.isNotNull(), "undated")
        .when(order_date == watermark, "at_watermark")
        .when(order_date < watermark, "older")
    )
    return (
        lookup_join(orders, broadcast_if_small(watermarks), "delivered_at", "inner")
        .select(
            "order_id",
            "delivered_at",
            order_date,
            watermark,
            reason.alias("reason"),
            "is_update",
        )
        .filter(col("reason").isNotNull())
    )
