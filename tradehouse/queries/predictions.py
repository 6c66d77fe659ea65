"""Train models on order lines up to a cutoff date and return scores alongside actual outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tradehouse.models import (
    forecast,
    recommendations,
    refund_risk,
    repeat_purchase,
    segments,
)
from tradehouse.queries import PERIOD
from tradehouse.sources.inputs import InputFolder

# Inclusive training cutoffs that hold out the last 30 and 7 days for evaluation.
MONTH_CUTOFF = PERIOD.anchor - timedelta(days=30)
WEEK_CUTOFF = PERIOD.anchor - timedelta(days=7)


def refund_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the refund probability of each order line after the cutoff."""
    inputs = InputFolder(spark, data_dir)
    return refund_risk.score_refund_risk(inputs.events(), inputs.skus(), MONTH_CUTOFF)


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each existing buyer orders in the 30 days after the cutoff."""
    events = InputFolder(spark, data_dir).events()
    return repeat_purchase.score_repeat_purchase(events, MONTH_CUTOFF)


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_buyers(InputFolder(spark, data_dir).events(), PERIOD.anchor)


def sku_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten SKUs per buyer, excluding those they had purchased by the cutoff."""
    inputs = InputFolder(spark, data_dir)
    return recommendations.sku_recommendations(
        inputs.events(), inputs.skus(), MONTH_CUTOFF
    )


def category_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily order counts per category for the week after the cutoff."""
    inputs = InputFolder(spark, data_dir)
    return forecast.category_order_forecast(inputs.events(), inputs.skus(), WEEK_CUTOFF)
