"""Test statistics and decisions against hand-computed values, and approximations against their error bounds."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import START_TIME
from tests.support import assert_same_rows, get_data_dir, create_df, rows_of, run_sql
from tillwatch import schemas
from tillwatch.forensics import statistics as stats
from tillwatch.forensics.decision import (
    BLOCKED,
    CHALLENGED,
    CLEARED,
    SIGNALS,
    with_decision,
    with_reason,
)
from tillwatch.forensics.lateness import late_arrivals
from tillwatch.forensics.rings import estimate_entity_users
from tillwatch.forensics.signals import FOREST_FEATURES, ScoredWindow
from tillwatch.forensics.window import with_fraud_score
from tillwatch.kernels.isolation import expected_path_length
from tillwatch.plans import reports, rings, rings_sql, signals, signals_sql
from tillwatch.sources.inputs import InputTables

POINT_IN_TIME_STATISTICS = (
    stats.zscore,
    stats.robust_zscore,
    stats.running_percentile,
    stats.hourly_velocity,
    stats.poisson_burst,
    stats.odd_hour,
    stats.spend_cosine,
    stats.merchant_path,
)


def test_single_customer_statistics_match_hand_computed_values(spark):
    minutes_and_amounts = [(0, 10.0), (0, 20.0), (60, 30.0), (61, 100.0)]
    rows = [
        {
            "transaction_id": f"t{index}",
            "customer_id": "one" + " " * index,
            "transaction_timestamp": START_TIME + timedelta(minutes=minutes),
            "amount_clean": amount,
        }
        for index, (minutes, amount) in enumerate(minutes_and_amounts)
    ]
    window = ScoredWindow(create_df(spark, schemas.SCORED, rows))
    actual = (
        window.statistics(*POINT_IN_TIME_STATISTICS, stats.quartile_fence)
        .orderBy("transaction_id")
        .toArrow()
        .to_pydict()
    )
    assert actual["upper_limit"] == [None, 10, 25, 40]
    assert actual["stat_zscore"] == pytest.approx([0, 0, 15 / math.sqrt(50), 8])
    assert actual["stat_modified_zscore"] == pytest.approx(
        [0, 0, 0.6745 * 15 / 10, 0.6745 * 80 / 12.5]
    )
    assert actual["stat_txns_last_1h"] == [1, 2, 1, 2]
    assert actual["hourly_rate"] == [0.01, 1, 2, 3]
    assert actual["stat_poisson_pvalue"][:2] == pytest.approx(
        [1 - math.exp(-0.01), 1 - 2 / math.e]
    )
    assert actual["stat_is_poisson_anomaly"] == [1, 0, 0, 0]


def test_point_in_time_statistics_ignore_future_rows(odd):
    is_before_cutoff = F.col("transaction_timestamp") < START_TIME + timedelta(days=61)
    without_future_df, with_future_df = (
        ScoredWindow(df)
        .statistics(*POINT_IN_TIME_STATISTICS, keep=["transaction_timestamp"])
        .filter(is_before_cutoff)
        for df in (odd.scored.filter(is_before_cutoff), odd.scored)
    )
    assert 0 < without_future_df.count() < odd.scored.count()
    assert_same_rows(rows_of(without_future_df), rows_of(with_future_df))


def create_signals_df(spark, cases):
    """Create a DataFrame from (score, top-score flag, space-separated short names of triggered signals) tuples."""
    rows = [
        {"ai_fraud_score": score, "has_top_score": has_top_score}
        | {
            signal.column: int(any(name in signal.column for name in triggered.split()))
            for signal in SIGNALS
        }
        for score, has_top_score, triggered in cases
    ]
    return spark.createDataFrame(rows)


def test_scores_bands_and_decisions_at_boundary_values(spark):
    high_weight_signals = (
        "iso velocity fraud_ring poisson maha zscore structuring odd_hour"
    )
    cases = {
        (0.0, False, ""): (0, 0, "LOW", CLEARED),
        (0.0, False, "iso benford entropy rare"): (1, 7, "LOW", CLEARED),
        (0.0, False, "mad iqr"): (2, 0, "LOW", CHALLENGED),
        (0.0, False, "fraud_ring"): (1, 7, "LOW", CHALLENGED),
        (0.1, True, ""): (0, 5.5, "LOW", CHALLENGED),
        (30.004 / 55, False, ""): (0, 30, "LOW", CLEARED),
        (30.01 / 55, False, ""): (0, 30.01, "MEDIUM", CLEARED),
        (40 / 55, False, "poisson"): (1, 45, "MEDIUM", CHALLENGED),
        (0.75, False, ""): (0, 41.25, "MEDIUM", BLOCKED),
        (0.875, False, ""): (0, 48.12, "MEDIUM", BLOCKED),
        (37 / 55, False, high_weight_signals): (8, 75, "HIGH", BLOCKED),
        (1.0, True, f"{high_weight_signals} mad iqr"): (10, 93, "CRITICAL", BLOCKED),
    }
    decisions_df = with_decision(create_signals_df(spark, cases))
    actual_df = decisions_df.select(
        "stat_signal_count", "composite_risk_score", "risk_band", "final_ciso_decision"
    )
    assert rows_of(actual_df) == list(cases.values())


def test_risk_reasons_have_fixed_order(spark):
    cases = {
        (0.749, False, ""): "No strong signals",
        (0.875, False, "rare iso"): (
            "AI high score (0.88) | Unsupervised anomaly (Isolation Forest) | Rare merchant transition"
        ),
        (0.825, False, ""): "AI high score (0.82)",
        (0.2, False, "iqr benford"): "Benford violation | Spend outlier (IQR)",
    }
    assert [
        row.risk_reason
        for row in with_reason(create_signals_df(spark, cases)).collect()
    ] == list(cases.values())


def test_isolation_forest_adds_to_signal_count_and_risk_score(spark, odd):
    is_anomaly = F.col("stat_is_iso_anomaly")
    df = signals.final_decision_with_forest(spark, odd.folder)
    actual = rows_of(
        df.select(
            is_anomaly,
            df.stat_signal_count - is_anomaly,
            df.composite_risk_score - 7 * is_anomaly,
        )
    )
    expected = run_sql(
        f"SELECT stat_signal_count, composite_risk_score FROM ({signals_sql.RISK_BANDS})",
        odd.folder,
    )
    assert {row[0] for row in actual} == {0, 1}
    assert_same_rows([row[1:] for row in actual], rows_of(expected))


def reference_path_lengths(
    sample: np.ndarray,
    points: np.ndarray,
    remaining_depth: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Compute path lengths for one isolation tree using the standard recursive algorithm."""
    splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
    if not remaining_depth or not splittable_features.size:
        return np.full(len(points), expected_path_length(len(sample)))
    feature = rng.choice(splittable_features)
    threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
    lengths = np.ones(len(points))
    for compare in (np.less_equal, np.greater):
        mask = compare(points[:, feature], threshold)
        lengths[mask] += reference_path_lengths(
            sample[compare(sample[:, feature], threshold)],
            points[mask],
            remaining_depth - 1,
            rng,
        )
    return lengths


def test_isolation_forest_scores_match_reference_implementation(spark):
    window = ScoredWindow(
        with_fraud_score(InputTables(spark, get_data_dir("sf0.01")).scored)
    )
    matrix = np.array(
        rows_of(window.forest_outliers().select("stat_iso_score", *FOREST_FEATURES))
    )
    actual = matrix[:, 0]
    points = matrix[:, 1:]
    rng = np.random.default_rng(0)
    lengths = [
        reference_path_lengths(rng.choice(points, 256, replace=False), points, 8, rng)
        for _ in range(200)
    ]
    expected = 2 ** -(np.mean(lengths, axis=0) / expected_path_length(256))
    assert np.abs(actual - expected).mean() < 0.015
    assert (
        np.corrcoef(actual.argsort().argsort(), expected.argsort().argsort())[0, 1]
        > 0.95
    )


def test_approx_thresholds_stay_within_rank_error_bound(spark):
    data_dir = get_data_dir("sf0.01")
    exact = run_sql(signals_sql.ALL_SIGNALS, data_dir)
    estimates = reports.approx_decision_thresholds(spark, data_dir).collect()
    assert len(estimates) == 8
    for metric, percentile, row_count, threshold in estimates:
        values = exact[metric].to_numpy()
        assert row_count == values.size
        assert (values < threshold - 1e-9).sum() <= (
            percentile / 100 + 0.001
        ) * row_count + 1
        assert (values <= threshold + 1e-9).sum() >= (
            percentile / 100 - 0.001
        ) * row_count - 1


def test_approx_quartiles_ignore_duplicates_and_are_exact_for_short_histories(
    spark, odd
):
    exact_sql = f"""{signals_sql.WITH_SIGNALS}
    SELECT transaction_id, count(*) OVER past, quantile_cont(amount, 0.25) OVER past, median(amount) OVER past,
        quantile_cont(amount, 0.75) OVER past
    FROM (SELECT DISTINCT group_key, micros, transaction_id, amount FROM prepared)
    WINDOW past AS (PARTITION BY group_key ORDER BY micros, transaction_id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
    """
    approx_df = signals.approx_past_amount_quartiles(spark, odd.folder)
    assert_same_rows(rows_of(approx_df), rows_of(run_sql(exact_sql, odd.folder)))


def test_approx_user_counts_are_exact_at_low_cardinality_and_close_at_high_cardinality(
    spark, odd
):
    exact_sql = f"""SELECT entity_kind, entity, count(*), count(DISTINCT customer_id) AS users, (users >= 8)::BIGINT
    FROM ({rings_sql.ENTITY_USES}) GROUP BY entity_kind, entity"""
    assert_same_rows(
        rows_of(rings.approx_shared_entity_users(spark, odd.folder)),
        rows_of(run_sql(exact_sql, odd.folder)),
    )
    column_exprs = (
        "string(id % 200000) AS customer_id",
        "'gateway' AS device_id",
        "NULL AS ip_address",
    )
    high_cardinality_df = spark.range(400_000).selectExpr(*column_exprs)
    assert estimate_entity_users(
        high_cardinality_df
    ).first().approx_customers == pytest.approx(200_000, rel=0.03)


def test_live_window_start_is_inclusive_and_monotonic(spark):
    def make_fraud_row(load_day, event_time):
        return {
            "ingested_at": START_TIME + timedelta(days=load_day),
            "transaction_timestamp": event_time,
            "is_fraud": 1,
        }

    late_row = make_fraud_row(17, START_TIME - timedelta(microseconds=1)) | {
        "amount_clean": 2.5
    }
    rows = [
        make_fraud_row(16, START_TIME + timedelta(days=15)),
        make_fraud_row(17, START_TIME),
        late_row,
        late_row,
    ]
    report = sorted(rows_of(late_arrivals(create_df(spark, schemas.SCORED, rows))))
    window_start = START_TIME.replace(tzinfo=None)
    assert [row[1:] for row in report] == [
        (window_start, 1, 0, 0, 0.0),
        (window_start, 3, 2, 2, 5.0),
    ]
