"""Test the published decision table, its daily refresh, and the reports and backtests of its decisions."""

from datetime import timedelta

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import write_tables
from tests.support import assert_same_rows, get_data_dir, rows_of, run_sql
from tillwatch import schemas
from tillwatch.forensics.decision import SIGNALS
from tillwatch.plans import loading_sql, model, model_sql
from tillwatch.sources.folders import ManifestLog
from tillwatch.sources.inputs import SILVER_HISTORY, WATCHLISTS
from tillwatch.sources.warehouse import Warehouse

# Risk points and analyst-facing reason for each signal, in the order they appear in risk_reason.
POINTS_AND_REASONS = {
    "stat_is_iso_anomaly": (7, "Unsupervised anomaly (Isolation Forest)"),
    "stat_is_velocity_anomaly": (7, "High velocity (5+ txns/hour)"),
    "stat_is_fraud_ring": (7, "Shared device/IP (ring)"),
    "stat_is_poisson_anomaly": (5, "Improbable burst (Poisson)"),
    "stat_is_maha_anomaly": (4, "Multivariate outlier (Mahalanobis)"),
    "stat_is_zscore_anomaly": (3, "Amount far from norm (Z-score)"),
    "stat_is_mad_anomaly": (0, "Robust outlier (MAD)"),
    "stat_is_structuring": (3, "Structuring amount"),
    "stat_is_odd_hour": (2, "Unusual hour"),
    "stat_is_benford_anomaly": (0, "Benford violation"),
    "stat_is_iqr_anomaly": (0, "Spend outlier (IQR)"),
    "stat_is_high_entropy": (0, "High behavior randomness"),
    "stat_is_rare_behavior_path": (0, "Rare merchant transition"),
}
UNCOUNTED_SIGNALS = {
    "stat_is_benford_anomaly",
    "stat_is_high_entropy",
    "stat_is_rare_behavior_path",
}


def assert_decisions_match_rules(pdf: pd.DataFrame) -> None:
    p80_score = np.quantile(pdf.ai_fraud_score, 0.8)
    for row in pdf.itertuples():
        triggered, score = [
            name for name in POINTS_AND_REASONS if getattr(row, name)
        ], row.ai_fraud_score
        risk = np.round(
            55 * score + sum(POINTS_AND_REASONS[name][0] for name in triggered), 2
        )
        reasons = [f"AI high score ({score:.2f})"] * (score >= 0.75) + [
            POINTS_AND_REASONS[name][1] for name in triggered
        ]
        signal_count = len(set(triggered) - UNCOUNTED_SIGNALS)
        velocity_or_ring = row.stat_is_velocity_anomaly or row.stat_is_fraud_ring
        fallback_decision = (
            "OTP"
            if score >= p80_score or risk >= 45 or signal_count >= 2 or velocity_or_ring
            else "CLEAR"
        )
        assert (row.composite_risk_score, row.stat_signal_count) == (
            pytest.approx(risk),
            signal_count,
        )
        assert (
            row.risk_band
            == ["LOW", "MEDIUM", "HIGH", "CRITICAL"][
                sum(risk > cutoff for cutoff in (30, 55, 75))
            ]
        )
        assert row.risk_reason == (" | ".join(reasons) or "No strong signals")
        assert row.final_ciso_decision.endswith(
            "BLOCK" if score >= 0.75 or risk >= 75 else fallback_decision
        )


@pytest.fixture(scope="module")
def forty_days(spark, tmp_path_factory):
    """Publish decisions from a 40-day history and return the data directory and warehouse.

    The history is too short to leave any training data before the third backtest window.
    """
    tables = {
        name: pq.read_table(f"{get_data_dir('sf0.01')}/{name}.parquet")
        for name in (SILVER_HISTORY, WATCHLISTS)
    }
    start = pc.max(tables[SILVER_HISTORY]["transaction_timestamp"]).as_py() - timedelta(
        days=40
    )
    tables[SILVER_HISTORY] = tables[SILVER_HISTORY].filter(
        pc.field("transaction_timestamp") >= start
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("short"),
        {name: table.to_pylist() for name, table in tables.items()},
    )
    warehouse = Warehouse.at(spark)
    model.published_decision_table(spark, data_dir, warehouse.root)
    return data_dir, warehouse


def test_signals_have_expected_points_reasons_and_order():
    assert [
        (signal.column, (signal.points, signal.reason)) for signal in SIGNALS
    ] == list(POINTS_AND_REASONS.items())


def test_published_table_contains_all_recent_rows_with_scores_and_decisions(
    spark, forty_days
):
    data_dir, warehouse = forty_days
    published_df = warehouse.published.read()
    scored_df = model.fraud_model_score_recent(spark, data_dir, warehouse.root).drop(
        "predicted_is_fraud"
    )
    recent_sql = f"SELECT 1 FROM silver_history WHERE transaction_timestamp >= {model_sql.HOLDOUT_START}"
    assert published_df.schema == schemas.PUBLISHED
    assert_same_rows(
        rows_of(published_df.select(scored_df.columns)), rows_of(scored_df)
    )
    assert published_df.dropna(
        subset=["stat_iso_score", "secure_ip_hash"]
    ).count() == len(run_sql(recent_sql, data_dir))
    assert_decisions_match_rules(published_df.toArrow().to_pandas())


def test_dashboard_aggregates_published_decisions_without_rewriting_them(
    spark, forty_days
):
    data_dir, warehouse = forty_days
    published_df = warehouse.published.read()
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register("published", published_df.toArrow()).sql(
                model_sql.DASHBOARD_OF_PUBLISHED
            )
        )
    report_df = model.published_dashboard_report(spark, data_dir, warehouse.root)
    assert report_df.columns == expected.column_names
    assert_same_rows(rows_of(report_df), rows_of(expected))
    assert warehouse.published.read().inputFiles() == published_df.inputFiles()


def test_backtest_rates_match_published_table_and_are_null_without_model(
    spark, forty_days
):
    data_dir, warehouse = forty_days
    windows = sorted(model.decision_rolling_backtest(spark, data_dir).collect())
    counts_sql = """SELECT greatest(1, ceil((epoch_us(newest) - epoch_us(transaction_timestamp)) / 1296000e6)) AS number,
        count(*), sum(is_fraud)::BIGINT
    FROM (SELECT *, max(transaction_timestamp) OVER () AS newest FROM silver_history) GROUP BY number ORDER BY number"""
    assert [
        (row.window_no, row.txn_rows, row.fraud_rows) for row in windows
    ] == rows_of(run_sql(counts_sql, data_dir))

    fraud_decisions = [
        row.final_ciso_decision
        for row in warehouse.published.read().where(F.col("is_fraud") == 1).collect()
    ]
    assert windows[0].block_rate == pytest.approx(
        np.mean([decision.endswith("BLOCK") for decision in fraud_decisions])
    )
    assert 1 - windows[0].overall_recall == pytest.approx(
        np.mean([d.endswith("CLEAR") for d in fraud_decisions])
    )
    assert (
        windows[2].block_rate,
        windows[2].overall_recall,
        windows[2].cleared_rows,
    ) == (None, None, None)


def test_daily_run_advances_window_without_retraining_and_is_idempotent(
    spark, odd, warehouse
):
    first_run_df = model.daily_detection_run(spark, odd.folder, warehouse.root)
    gold_sql = f"({loading_sql.REBUILT_GOLD}) UNION ALL ({loading_sql.APPENDED_GOLD})"
    window_sql = f"""SELECT transaction_id, ingested_at, transaction_timestamp, is_fraud, coalesce(amount_clean, 0),
        velocity_24h, device_risk_score, sql_baseline_flag
    FROM ({gold_sql}) QUALIFY transaction_timestamp >= max(transaction_timestamp) OVER () - INTERVAL 360 HOUR"""
    assert_same_rows(
        rows_of(first_run_df.select(first_run_df.columns[:8])),
        rows_of(run_sql(window_sql, odd.folder)),
    )
    assert_decisions_match_rules(first_run_df.toArrow().to_pandas())

    gold_files = warehouse.gold.read().inputFiles()
    assert_same_rows(
        rows_of(model.daily_detection_run(spark, odd.folder, warehouse.root)),
        rows_of(first_run_df),
    )
    assert warehouse.gold.read().inputFiles() == gold_files
    assert len(ManifestLog(spark, warehouse.model_path).folders()) == 1
