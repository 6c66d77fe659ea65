"""Tests for model quality on a holdout period, and for data leakage from that period."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.awkward_data import make_edge_case_tables
from tests.support import (
    ANCHOR,
    days_ago,
    make_dataframe,
    make_order_line,
    make_product,
    collect_sorted_rows,
    capture_stages,
    write_inputs,
)
from tradehouse.models import recommendations
from tradehouse.models.forecast import category_order_forecast
from tradehouse.models.recommendations import sku_recommendations
from tradehouse.models.refund_risk import score_refund_risk
from tradehouse.models.repeat_purchase import score_repeat_purchase
from tradehouse.models.segments import RFM_FEATURES, segment_buyers
from tradehouse.queries import predictions
from tradehouse.schemas import SOURCE_SKU
from tradehouse.sources.inputs import InputFolder

CUTOFF = date(2026, 6, 1)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture(params=["awkward", "empty"])
def unusual(request, tmp_path) -> str:
    return write_inputs(
        tmp_path,
        **(make_edge_case_tables(seed=2) if request.param == "awkward" else {}),
    )


@pytest.fixture
def small(spark, data_root) -> InputFolder:
    return InputFolder(spark, str(data_root / "sf0.001"))


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_lines_with_known_skus(folder: str) -> pd.DataFrame:
    events = pd.read_parquet(f"{folder}/trade_order_events.parquet")
    return events.merge(pd.read_parquet(f"{folder}/sku_info.parquet"), on="sku_id")


def group_skus_by_buyer(lines: pd.DataFrame) -> dict[int, set[int]]:
    return {user: set(skus) for user, skus in lines.groupby("user_id").sku_id}


def get_validated_recommendations(spark, folder: str) -> dict[int, set[int]]:
    """Return each buyer's recommended SKUs, asserting that the lists are complete and ranked."""
    lines = read_lines_with_known_skus(folder)
    purchased = group_skus_by_buyer(lines[lines.dt <= CUTOFF])
    catalogue = set().union(*purchased.values())
    recs_by_user = defaultdict(list)
    for user, *entry in sorted(
        predictions.sku_recommendations(spark, folder).collect()
    ):
        recs_by_user[user].append(entry)
    assert recs_by_user.keys() == {
        user for user, skus in purchased.items() if skus != catalogue
    }
    for user, entries in recs_by_user.items():
        ranks, skus, scores = zip(*entries, strict=True)
        assert len(set(skus)) == min(10, len(catalogue) - len(purchased[user]))
        assert ranks == tuple(range(1, len(set(skus)) + 1))
        assert catalogue.issuperset(skus) and purchased[user].isdisjoint(skus)
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )
    return {
        user: {sku for _, sku, _ in entries} for user, entries in recs_by_user.items()
    }


def perturb_events_after(events, cutoff: date, **overrides):
    """Return ``events`` with the given columns overridden in rows dated after ``cutoff``."""
    after_cutoff = col("dt") > cutoff
    return events.withColumns(
        {
            name: when(after_cutoff, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def test_refund_risk_meets_auc_and_calibration_thresholds(spark, sample):
    scores = predictions.refund_risk_scores(spark, sample).toPandas()
    assert compute_roc_auc(scores.is_refund == 1, scores.refund_probability) >= 0.62
    assert scores.refund_probability.mean() == pytest.approx(
        scores.is_refund.mean(), abs=0.03
    )


def test_refund_risk_scores_are_valid_probabilities(spark, unusual):
    scores = predictions.refund_risk_scores(spark, unusual).toPandas()
    assert scores.refund_probability.between(0, 1).all()


def test_refund_risk_ignores_refunds_after_cutoff(small):
    flipped_events = perturb_events_after(
        small.events(), CUTOFF, is_refund=1 - col("is_refund")
    )
    original_scores, flipped_scores = (
        collect_sorted_rows(
            score_refund_risk(events, small.skus(), CUTOFF).drop("is_refund")
        )
        for events in (small.events(), flipped_events.drop("updated_at"))
    )
    assert original_scores == flipped_scores


def test_refund_risk_without_past_refunds_is_low_but_nonzero(spark):
    events = make_dataframe(
        spark,
        [make_order_line(order=n, age=40) for n in range(8)]
        + [make_order_line(sku=99, user=99)],
    )
    scores = score_refund_risk(
        events, make_dataframe(spark, [make_product()], SOURCE_SKU), CUTOFF
    )
    assert collect_sorted_rows(scores, "refund_probability") == [(0.1,)]


def test_repeat_purchase_meets_auc_and_calibration_thresholds(spark, sample):
    scores = predictions.repeat_purchase_scores(spark, sample).toPandas()
    assert compute_roc_auc(scores.purchased, scores.purchase_probability) >= 0.75
    assert scores.purchase_probability.mean() == pytest.approx(
        scores.purchased.mean(), abs=0.1
    )


def test_repeat_purchase_scores_are_valid_probabilities(spark, unusual):
    scores = predictions.repeat_purchase_scores(spark, unusual).toPandas()
    assert scores.purchase_probability.between(0, 1).all()


def test_repeat_purchase_ignores_events_after_cutoff(small):
    with_holdout, without_holdout = (
        collect_sorted_rows(score_repeat_purchase(events, CUTOFF).drop("purchased"))
        for events in (small.events(), small.events().where(col("dt") <= CUTOFF))
    )
    assert with_holdout == without_holdout


def test_segmentation_converges_to_compact_clusters(spark, sample):
    buyers = predictions.buyer_segments(spark, sample).toPandas()
    log_features = np.log1p(buyers[list(RFM_FEATURES)].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(buyers)), buyers.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= (scaled_features.to_numpy() ** 2).sum() / 3


def test_every_buyer_has_valid_segment(spark, unusual):
    assert (
        predictions.buyer_segments(spark, unusual)
        .toPandas()
        .segment.isin(range(5))
        .all()
    )


def test_five_distinct_buyer_profiles_yield_five_segments_despite_duplicates(spark):
    totals = ["10.00"] * 200 + ["10.01", "10.02", "-5.00", "90000.00"]
    events = make_dataframe(
        spark,
        [
            make_order_line(order=n, user=n, total=total)
            for n, total in enumerate(totals)
        ],
    )
    segments = segment_buyers(events, ANCHOR).select("segment").distinct()
    assert collect_sorted_rows(segments) == [(0,), (1,), (2,), (3,), (4,)]


def test_identical_buyers_share_a_segment(spark):
    events = make_dataframe(spark, [make_order_line(order=n, user=n) for n in range(7)])
    assert segment_buyers(events, ANCHOR).select("segment").distinct().count() == 1


def test_recommendations_outperform_popularity_baseline(spark, sample):
    lines = read_lines_with_known_skus(sample)
    purchased = group_skus_by_buyer(lines[lines.dt <= CUTOFF])
    holdout = group_skus_by_buyer(lines[lines.dt > CUTOFF])
    buyer_counts = Counter(sku for skus in purchased.values() for sku in skus)
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline = {
        user: set(islice((sku for sku in best_sellers if sku not in skus), 10))
        for user, skus in purchased.items()
    }

    def count_hits(recommended: dict[int, set[int]]) -> int:
        return sum(
            not skus.isdisjoint(holdout.get(user, ()))
            for user, skus in recommended.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, sample)
    ) >= 1.15 * count_hits(baseline)


def test_recommendations_include_all_unpurchased_skus_in_small_catalogue(
    spark, unusual
):
    get_validated_recommendations(spark, unusual)


def test_recommendations_ignore_events_after_cutoff(small):
    with_holdout, without_holdout = (
        collect_sorted_rows(sku_recommendations(events, small.skus(), CUTOFF))
        for events in (small.events(), small.events().where(col("dt") <= CUTOFF))
    )
    assert with_holdout == without_holdout


def test_recommendation_shuffle_parallelism_scales_with_data_volume(spark, monkeypatch):
    events = make_dataframe(
        spark,
        [
            make_order_line(order=n // 3, user=n % 50, sku=n % 41, age=40)
            for n in range(150)
        ],
    )
    skus = make_dataframe(
        spark,
        [make_product(sku, category=str(sku % 2)) for sku in range(41)],
        SOURCE_SKU,
    )
    expected = collect_sorted_rows(sku_recommendations(events, skus, CUTOFF))
    actual = []
    monkeypatch.setattr(recommendations, "EVIDENCE_PER_TASK", 50, raising=False)
    result = sku_recommendations(events, skus, CUTOFF)
    stages = capture_stages(spark, lambda: actual.extend(collect_sorted_rows(result)))
    assert len(actual) == 500 and actual == expected
    map_stage = max(stages, key=lambda stage: stage.shuffleWriteRecords())
    reduce_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
    assert map_stage.shuffleWriteRecords() <= 50 * map_stage.numTasks()
    assert reduce_stage.shuffleReadRecords() <= 50 * reduce_stage.numTasks()


def test_forecast_outperforms_trailing_mean_baseline(spark, data_root):
    folder = str(data_root / "sf0.1")
    lines = read_lines_with_known_skus(folder)
    recent_lines = lines[lines.dt.between(days_ago(34), days_ago(7))]
    order_counts = recent_lines.drop_duplicates(
        ["category_name", "dt", "order_id"]
    ).category_name.value_counts()
    forecast = predictions.category_order_forecast(spark, folder).toPandas()
    baseline = forecast.category_name.map(order_counts / 28).fillna(0)
    total_abs_error = (forecast.forecast_orders - forecast.actual_orders).abs().sum()
    assert total_abs_error <= 0.9 * (baseline - forecast.actual_orders).abs().sum()


def test_forecast_is_finite_and_non_negative(spark, unusual):
    forecast = (
        predictions.category_order_forecast(spark, unusual).toPandas().forecast_orders
    )
    assert (np.isfinite(forecast) & (forecast >= 0)).all()


def test_forecast_captures_weekly_seasonality_and_ignores_promotion_spike(spark):
    orders_by_age = {age: 1 + days_ago(age).weekday() for age in range(7, 63)} | {
        10: 60,
        3: 40,
    }
    lines = [
        make_order_line(order=age * 100 + n, age=age)
        for age in orders_by_age
        for n in range(orders_by_age[age])
    ]
    skus = make_dataframe(spark, [make_product()], SOURCE_SKU)
    forecast = category_order_forecast(make_dataframe(spark, lines), skus, days_ago(7))
    expected = [
        (days_ago(age), 1.0 + days_ago(age).weekday()) for age in range(6, -1, -1)
    ]
    assert collect_sorted_rows(forecast, "dt", "forecast_orders") == expected


def test_forecast_includes_category_without_recent_sales(spark):
    events = [
        make_order_line(order=age, age=age, sku=1 + (age > 100)) for age in range(110)
    ]
    skus = make_dataframe(
        spark, [make_product(1), make_product(2, category="garden")], SOURCE_SKU
    )
    forecast = category_order_forecast(make_dataframe(spark, events), skus, ANCHOR)
    assert (
        forecast.where("category_name = 'garden' AND forecast_orders > 0").count() == 7
    )
