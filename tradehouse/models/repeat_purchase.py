"""Predict the probability that an existing buyer orders again."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from tradehouse.models.logistic import fit_logistic_regression


def score_repeat_purchase(
    events: DataFrame, cutoff: date, horizon_days: int = 30
) -> DataFrame:
    """Predict each existing buyer's probability of ordering in the ``horizon_days`` after ``cutoff``.

    The model is trained on a snapshot from one horizon earlier, whose labels are fully observed
    by the cutoff. ``purchased`` is the ground truth, for evaluation only.
    """
    active_days = events.select("user_id", "dt").distinct()
    train_df = _build_labeled_features(
        active_days, cutoff - timedelta(horizon_days), horizon_days
    )
    features = [
        log1p(name) for name in ("idle_days", "known_days", "visits", "recent_visits")
    ]
    probability = fit_logistic_regression(train_df, features, col("purchased"))
    return _build_labeled_features(active_days, cutoff, horizon_days).select(
        "user_id", "purchased", probability.alias("purchase_probability")
    )


def _build_labeled_features(
    active_days: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build each buyer's features as of ``cutoff`` and a purchase label for the next horizon."""
    is_past = col("dt") <= cutoff
    days_ago = when(is_past, datediff(lit(cutoff), "dt"))
    return (
        active_days.where(col("dt") <= cutoff + timedelta(horizon_days))
        .groupBy("user_id")
        .agg(
            F.min(days_ago).alias("idle_days"),
            F.max(days_ago).alias("known_days"),
            count(days_ago).alias("visits"),
            count_if(days_ago < horizon_days).alias("recent_visits"),
            bool_or(~is_past).alias("purchased"),
        )
        .where(col("visits") > 0)
    )
