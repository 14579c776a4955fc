"""Churn prediction: the probability that a buyer places no order within a given horizon."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    datediff,
    least,
    lit,
    log1p,
    to_date,
    when,
)

from martworks.functions.times import timestamp_literal
from martworks.learning.classifier import fit_logistic_regression
from martworks.models.customers import dated_purchases
from martworks.models.staging import ORDERS
from martworks.sources import Sources

# Cap the lookback window so features are comparable between training and scoring.
LOOKBACK_DAYS = 180
RECENT_WINDOWS_DAYS = (30, 90, LOOKBACK_DAYS)


def _build_buyer_snapshot(
    orders: DataFrame, as_of: datetime, horizon: timedelta
) -> DataFrame:
    """Build point-in-time features and a `churned` label for buyers who ordered before `as_of`."""
    order_date = col("order_date")
    is_past = order_date < timestamp_literal(as_of)
    age_days = when(is_past, datediff(lit(as_of.date()), to_date(order_date)))
    return (
        dated_purchases(orders)
        .filter(order_date < timestamp_literal(as_of + horizon))
        .groupBy("customer_id")
        .agg(
            count_if(is_past).alias("prior_orders"),
            bool_and(is_past).alias("churned"),
            least(F.min(age_days), lit(LOOKBACK_DAYS)).alias("idle_days"),
            least(F.max(age_days), lit(LOOKBACK_DAYS)).alias("known_days"),
            *(
                count_if(age_days <= days).alias(f"orders_{days}d")
                for days in RECENT_WINDOWS_DAYS
            ),
        )
        .filter(col("prior_orders") > 0)
    )


def score_churn_risk(
    orders: DataFrame, cut_off: datetime, horizon_days: int = 90
) -> DataFrame:
    """Score each buyer's risk of not ordering within the horizon after the cut-off.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by the
    cut-off. Later orders only populate `churned`, which can be used to evaluate the scores.
    """
    horizon = timedelta(days=horizon_days)
    features = [
        col("idle_days"),
        log1p("known_days"),
        *(log1p(f"orders_{days}d") for days in RECENT_WINDOWS_DAYS),
    ]
    training_data = _build_buyer_snapshot(orders, cut_off - horizon, horizon)
    risk = fit_logistic_regression(training_data, "churned", features)
    buyers = _build_buyer_snapshot(orders, cut_off, horizon)
    return buyers.select(
        "customer_id", "prior_orders", "churned", risk.alias("churn_risk")
    )


def customer_churn_risk(
    spark: SparkSession,
    sources: Sources,
    cut_off: datetime = datetime(2026, 8, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each buyer's probability of not ordering within the horizon after the cut-off."""
    return score_churn_risk(ORDERS.read(spark, sources), cut_off, horizon_days)
