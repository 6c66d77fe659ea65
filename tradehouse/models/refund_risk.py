"""Predict the probability that an order line is refunded."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    when,
)

from tradehouse.functions.money import coalesce_zero, safe_ratio
from tradehouse.functions.trade import is_refunded
from tradehouse.models.logistic import fit_logistic_regression
from tradehouse.operators.facts import with_sku_attributes
from tradehouse.operators.joins import join_skewed
from tradehouse.schemas import SKU, SKU_ATTRIBUTES
from tradehouse.session import materialize

# Columns to target-encode, each with its prior weight: a pseudo-count of lines at the base rate.
SMOOTHING_WEIGHTS = {"user_id": 10, "sku_id": 40, "brand_name": 50, "category_name": 50}
NUM_FOLDS = 5


def score_refund_risk(events: DataFrame, skus: DataFrame, cutoff: date) -> DataFrame:
    """Train on order lines up to ``cutoff`` and score later ones, skipping invalid refund flags.

    The features are price, discount rates, and the historical refund rates of the buyer, SKU,
    brand and category. Training rows use out-of-fold rates, with folds assigned by order, to
    prevent target leakage.
    """
    is_training = col("dt") <= cutoff
    fold = when(is_training, pmod(F.hash("order_id"), lit(NUM_FOLDS))).otherwise(
        NUM_FOLDS
    )
    valid_lines = events.where(col("is_refund").isin(0, 1)).withColumn("fold", fold)
    train_df = valid_lines.where(is_training)

    sku_counts = materialize(
        with_sku_attributes(_out_of_fold_counts(train_df, "sku_id"), skus, "full")
    )
    n_lines, n_refunds = sku_counts.agg(
        F.sum(f"lines_{NUM_FOLDS}"), F.sum(f"refunds_{NUM_FOLDS}")
    ).first()
    base_rate = ((n_refunds or 0) + 1) / ((n_lines or 0) + 2)
    buyer_rates = materialize(
        _target_encode(_out_of_fold_counts(train_df, "user_id"), "user_id", base_rate)
    )
    lines = join_skewed(
        valid_lines,
        _target_encode_products(sku_counts, base_rate),
        "sku_id",
        how="left",
    )
    lines = join_skewed(lines, buyer_rates, "user_id", how="left")

    features = [
        coalesce_zero(get(f"{key}_rates", "fold")) for key in SMOOTHING_WEIGHTS
    ] + _price_features()
    probability = fit_logistic_regression(
        lines.where(is_training), features, col("is_refund")
    )
    return lines.where(~is_training).select(
        "event_id", "is_refund", probability.alias("refund_probability")
    )


def _price_features() -> list[Column]:
    original_amount = col("split_original_amount")

    def discount_rate(column: str) -> Column:
        return least(
            greatest(safe_ratio(col(column), original_amount), lit(0.0)), lit(1.0)
        )

    log_price = log1p(greatest(original_amount, lit(0)))
    return [
        log_price,
        discount_rate("split_activity_amount"),
        discount_rate("split_coupon_amount"),
    ]


def _out_of_fold_counts(train_df: DataFrame, key: str) -> DataFrame:
    """Count ``lines_<i>`` and ``refunds_<i>`` per ``key``, excluding fold i.

    Index ``NUM_FOLDS`` covers the full training set.
    """
    agg_exprs = []
    for fold in range(NUM_FOLDS + 1):
        is_out_of_fold = col("fold") != fold
        agg_exprs.append(count_if(is_out_of_fold).alias(f"lines_{fold}"))
        agg_exprs.append(
            count_if(is_out_of_fold & is_refunded()).alias(f"refunds_{fold}")
        )
    return train_df.groupBy(key).agg(*agg_exprs)


def _target_encode(counts: DataFrame, key: str, base_rate: float) -> DataFrame:
    """Compute the log ratio of the smoothed refund rate to ``base_rate`` per ``key`` and fold."""
    prior = SMOOTHING_WEIGHTS[key]
    log_ratios = [
        log(
            (col(f"refunds_{fold}") / base_rate + prior)
            / (col(f"lines_{fold}") + prior)
        )
        for fold in range(NUM_FOLDS + 1)
    ]
    return counts.select(key, array(*log_ratios).alias(f"{key}_rates"))


def _target_encode_products(sku_counts: DataFrame, base_rate: float) -> DataFrame:
    """Combine the SKU, brand and category encodings per SKU, so order lines need only one join."""
    agg_exprs = [
        F.sum(name).alias(name) for name in sku_counts.drop(*SKU.names).columns
    ]
    rates = sku_counts.select(*SKU.names).join(
        _target_encode(sku_counts, "sku_id", base_rate), "sku_id"
    )
    for key in ("brand_name", "category_name"):
        counts = sku_counts.groupBy(key).agg(*agg_exprs)
        rates = join_skewed(
            rates, _target_encode(counts, key, base_rate), key, how="left"
        )
    return materialize(rates.drop(*SKU_ATTRIBUTES.names))
