"""Queries on the scored window: individual forensic statistics, the combined signal table and risk decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.forensics import statistics as stats
from tillwatch.forensics.decision import DECISION_COLUMNS, with_decision, with_reason
from tillwatch.forensics.signals import ScoredWindow
from tillwatch.forensics.window import with_fraud_score
from tillwatch.functions.columns import alias_columns
from tillwatch.sources.inputs import InputTables


def _load_scored_window(spark: SparkSession, data_dir: str) -> ScoredWindow:
    return ScoredWindow(with_fraud_score(InputTables(spark, data_dir).scored))


def scored_window_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs to the statistics: fraud probability, zero-filled numeric columns and low sample size flag."""
    input_columns = ["group_key", "ai_fraud_score", "amount", "balance", "account_age"]
    rename_map = {
        "amount": "amount_clean",
        "balance": "balance_clean",
        "account_age": "account_age_minutes",
    }
    return (
        _load_scored_window(spark, data_dir)
        .statistics(stats.sample_size, keep=input_columns)
        .withColumnsRenamed(rename_map)
    )


def amount_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts more than 1.5 IQR above the third quartile of the customer's prior amounts."""
    return _load_scored_window(spark, data_dir).statistics(stats.quartile_fence)


def amount_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's z-score against the customer's prior amounts and flag |z| > 3."""
    return _load_scored_window(spark, data_dir).statistics(stats.zscore)


def amount_mad_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's modified z-score from the customer's historical median and MAD, and flag |z| > 3.5."""
    return _load_scored_window(spark, data_dir).statistics(stats.robust_zscore)


def amount_running_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's running percentile per customer, including ties, and flag values above 98%."""
    return _load_scored_window(spark, data_dir).statistics(stats.running_percentile)


def hourly_velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer's transactions in the trailing hour, including the current one, and flag five or more."""
    return _load_scored_window(spark, data_dir).statistics(stats.hourly_velocity)


def poisson_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Poisson p-value of the trailing-hour count at the customer's prior hourly rate and flag p < 0.01."""
    return _load_scored_window(spark, data_dir).statistics(stats.poisson_burst)


def odd_hour_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute z-score of the hour of day against the customer's history and flag |z| > 2 at night."""
    return _load_scored_window(spark, data_dir).statistics(stats.odd_hour)


def spend_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between each (amount, balance) vector and the customer's historical mean."""
    return _load_scored_window(spark, data_dir).statistics(stats.spend_cosine)


def structuring_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts that round to a multiple of 100, or to between 1 and 10 below a multiple of 500."""
    return _load_scored_window(spark, data_dir).rows.select(
        "transaction_id", *alias_columns(**stats.structuring_flags())
    )


def mahalanobis_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Mahalanobis distance of (amount, balance, account age) from the window mean and flag the top 1%."""
    distances_df = _load_scored_window(spark, data_dir).distance_outliers()
    return distances_df.select(
        "transaction_id", "stat_mahalanobis_score", "stat_is_maha_anomaly"
    )


def merchant_category_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each customer's merchant categories and flag the top 5% of rows."""
    return _load_scored_window(spark, data_dir).erratic_customers()


def rare_merchant_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transition from the customer's previous merchant and flag those seen fewer than five times."""
    return _load_scored_window(spark, data_dir).rare_paths()


def benford_high_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each customer's amounts with a leading digit of 7, 8 or 9 and flag values above 0.5."""
    return _load_scored_window(spark, data_dir).statistics(
        stats.benford, keep=["first_digit"]
    )


def isolation_forest_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's isolation forest anomaly score and flag scores above 0.5."""
    anomaly_scores_df = _load_scored_window(spark, data_dir).forest_outliers()
    return anomaly_scores_df.select(
        "transaction_id", "stat_iso_score", "stat_is_iso_anomaly"
    )


def shared_device_ip_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers on each transaction's device and IP address and flag eight or more on either."""
    user_counts_df = _load_scored_window(spark, data_dir).shared_entities()
    return user_counts_df.select(
        "transaction_id",
        "stat_device_shared_users",
        "stat_ip_shared_users",
        "stat_is_fraud_ring",
    )


def forensic_signal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fourteen non-learned statistics for every scored transaction."""
    signals_df = _load_scored_window(spark, data_dir).all_signals()
    return signals_df.select(
        "transaction_id", "ai_fraud_score", *schemas.NON_LEARNED_SIGNALS
    )


def approx_past_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles of the customer's prior amounts at each transaction, approximated for very long histories."""
    return _load_scored_window(spark, data_dir).estimated_past_quartiles()


def composite_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's signal count, composite risk score (0 to 100) and risk band."""
    decisions_df = with_decision(
        _load_scored_window(spark, data_dir).deciding_signals()
    )
    return decisions_df.select(
        "transaction_id", "stat_signal_count", "composite_risk_score", "risk_band"
    )


def risk_reason_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable description of each transaction's triggered signals for analysts."""
    return with_reason(_load_scored_window(spark, data_dir).all_signals()).select(
        "transaction_id", "risk_reason"
    )


def final_risk_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scored transaction as blocked, challenged with a one-time password or cleared."""
    decisions_df = with_decision(
        _load_scored_window(spark, data_dir).deciding_signals()
    )
    return decisions_df.select(
        "transaction_id",
        "ai_fraud_score",
        "composite_risk_score",
        "final_ciso_decision",
    )


def final_decision_with_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score, band, reason and decision using all fifteen statistics, including the isolation forest."""
    decisions_df = with_reason(
        with_decision(
            _load_scored_window(spark, data_dir).all_signals(isolation_forest=True)
        )
    )
    return decisions_df.select(
        "transaction_id",
        "ai_fraud_score",
        "stat_iso_score",
        "stat_is_iso_anomaly",
        *DECISION_COLUMNS,
    )
