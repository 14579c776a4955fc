"""Order return risk scoring. Returns explain most of the gap between gross and net revenue."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    log,
    log1p,
    when,
)

from martworks.functions.times import timestamp_literal
from martworks.learning.classifier import fit_logistic_regression
from martworks.models.marts import is_completed
from martworks.models.staging import ORDER_ITEMS, ORDERS
from martworks.operators.joins import lookup_join
from martworks.sources import Sources
from martworks.storage import materialize

# Prior strength: at this many orders, a customer's or category's return rate has the same weight
# as the base rate.
PRIOR_ORDERS = 10


def _basket_features(items: DataFrame) -> DataFrame:
    """Aggregate line items into size and value features per order."""
    return items.groupBy("order_id").agg(
        lit(1).alias("has_lines"),
        log1p(count("*")).alias("lines"),
        log1p(F.sum(col("subtotal").cast("double"))).alias("value"),
        log1p(F.max(col("unit_price").cast("double"))).alias("top_price"),
    )


def _is_training_example() -> Column:
    return ~col("is_recent") & col("returned").isNotNull()


def _with_target_encoding(orders: DataFrame, key: str, base_rate: float) -> DataFrame:
    """Add `tendency`, the log odds ratio of the key's training return rate to the base rate.

    The rate is smoothed toward the base rate. Training rows use leave-one-out encoding to avoid
    target leakage, so their features are comparable to those of scored orders.
    """
    counts = count("*").alias("examples"), count_if("returned").alias("returns")
    key_stats = orders.filter(_is_training_example()).groupBy(key).agg(*counts)
    other_returns = col("returns") - (_is_training_example() & col("returned")).cast(
        "int"
    )
    other_examples = col("examples") - _is_training_example().cast("int")
    smoothed_rate = (other_returns + PRIOR_ORDERS * base_rate) / (
        other_examples + PRIOR_ORDERS
    )
    rate = coalesce(smoothed_rate, lit(base_rate))
    log_odds_ratio = log(rate / (1 - rate) * (1 - base_rate) / base_rate).alias(
        "tendency"
    )
    return lookup_join(orders, key_stats, key).select(*orders.columns, log_odds_ratio)


def _category_features(
    orders: DataFrame, items: DataFrame, base_rate: float
) -> DataFrame:
    """Aggregate each order's category target encodings into sum, max and min features."""
    labels = orders.select("order_id", "is_recent", "returned")
    order_categories = materialize(
        items.select("order_id", "category").distinct().join(labels, "order_id")
    )
    aggregations = {"sum": F.sum, "most": F.max, "least": F.min}
    return (
        _with_target_encoding(order_categories, "category", base_rate)
        .groupBy("order_id")
        .agg(
            *(
                agg_fn("tendency").alias(f"category_{name}")
                for name, agg_fn in aggregations.items()
            )
        )
    )


def score_return_risk(
    orders: DataFrame, items: DataFrame, cut_off: datetime
) -> DataFrame:
    """Train on orders before the cut-off and score those at or after it.

    `returned` is the outcome so far: true if any of the order's rows is returned, else false if
    any is completed, else null. Outcomes of scored orders never affect any score.
    """
    label = when(col("status") == "returned", True).when(is_completed(), False)
    order_headers = orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        (F.min("order_date") >= timestamp_literal(cut_off)).alias("is_recent"),
        F.max(label).alias("returned"),
    )
    # Exclude refund lines, which would leak the label.
    sale_lines = items.filter(
        coalesce(least("unit_price", "quantity", "subtotal"), lit(0)) >= 0
    )
    dated_orders = materialize(order_headers.dropna(subset="is_recent"))
    example_count, return_count = (
        dated_orders.filter(_is_training_example())
        .agg(count("*"), count_if("returned"))
        .first()
    )
    base_rate = (return_count + 1) / (example_count + 2)

    order_features = _basket_features(sale_lines).join(
        _category_features(dated_orders, sale_lines, base_rate), "order_id"
    )
    encoded_orders = _with_target_encoding(dated_orders, "customer_id", base_rate)
    dataset = materialize(encoded_orders.join(order_features, "order_id", "left"))
    features = [
        coalesce(name, lit(0)) for name in ("tendency", *order_features.columns[1:])
    ]
    risk = fit_logistic_regression(
        dataset.filter(_is_training_example()), "returned", features
    )
    return dataset.filter("is_recent").select(
        "order_id", "returned", risk.alias("return_risk")
    )


def order_return_risk(
    spark: SparkSession, sources: Sources, cut_off: datetime = datetime(2026, 8, 1)
) -> DataFrame:
    """Predict return probability for orders at or after the cut-off, training on earlier orders."""
    return score_return_risk(
        ORDERS.read(spark, sources), ORDER_ITEMS.read(spark, sources), cut_off
    )
