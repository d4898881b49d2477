"""Queries that aggregate the scored window for analysts, management and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.forensics import diagnostics, reports
from tillwatch.forensics.decision import with_decision
from tillwatch.forensics.lateness import late_arrivals
from tillwatch.forensics.signals import ScoredWindow
from tillwatch.forensics.window import with_fraud_score
from tillwatch.medallion.rules import Watchlists, with_rule_verdict
from tillwatch.operators.ranking import compute_binary_metrics
from tillwatch.sources.inputs import InputTables


def _load_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_fraud_score(InputTables(spark, data_dir).scored)


def _compute_decisions(scored_df: DataFrame, *keep: str) -> DataFrame:
    return with_decision(
        ScoredWindow(scored_df).deciding_signals(["is_fraud", "amount_clean", *keep])
    )


def decision_vs_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled transactions by decision and true label."""
    return reports.decisions_by_label(_compute_decisions(_load_scored(spark, data_dir)))


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction and fraud counts, amounts and mean risk score per risk band."""
    return reports.risk_bands(_compute_decisions(_load_scored(spark, data_dir)))


def signal_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction and fraud counts by number of triggered signals."""
    return reports.signal_counts(_compute_decisions(_load_scored(spark, data_dir)))


def business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row management summary of detected and missed fraud, false positives, recall and amounts."""
    return reports.management_summary(_compute_decisions(_load_scored(spark, data_dir)))


def dashboard_attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate decisions and amounts by attack type to show which attacks go undetected."""
    return reports.summarize_by_attack_type(
        _compute_decisions(_load_scored(spark, data_dir), "attack_type", "group_key")
    )


def dashboard_country_category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraudulent and blocked transactions by merchant country, by merchant category and by both."""
    decisions_df = _compute_decisions(
        _load_scored(spark, data_dir), "merchant_country", "merchant_category_code"
    )
    return reports.summarize_by_country_and_category(decisions_df)


def dashboard_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decision counts, recall and missed fraud amount per UTC day."""
    return reports.daily_trend(
        _compute_decisions(_load_scored(spark, data_dir), "transaction_timestamp")
    )


def baseline_vs_final_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the rule verdict and final decision to show what the model and statistics add."""
    baseline_df = with_rule_verdict(
        _load_scored(spark, data_dir),
        Watchlists(InputTables(spark, data_dir).watchlists),
    )
    return reports.summarize_by_verdict_and_decision(
        _compute_decisions(baseline_df, "sql_baseline_flag")
    )


def riskiest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by risk score, each with their highest-risk transaction."""
    return reports.riskiest_customers(
        _compute_decisions(_load_scored(spark, data_dir), "group_key")
    )


def signal_precision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forensic flag's precision, recall and count of frauds caught below the model's block threshold."""
    return diagnostics.signal_precision(
        ScoredWindow(_load_scored(spark, data_dir)).all_signals(["is_fraud"])
    )


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert count, recall and precision at five upper percentiles of the model score."""
    return diagnostics.threshold_sweep(_load_scored(spark, data_dir))


def score_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of the model score."""
    return diagnostics.score_distribution(_load_scored(spark, data_dir))


def score_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC, average precision and log loss for the input scores."""
    metrics_df = compute_binary_metrics(
        _load_scored(spark, data_dir), "ai_fraud_score", "is_fraud"
    )
    report_df = metrics_df.select(
        "labelled_rows", "positives", "roc_auc", "average_precision", "log_loss"
    )
    return report_df.withColumnRenamed("positives", "fraud_rows")


def approx_decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles used by the decision rules and the threshold sweep in a single pass."""
    return diagnostics.estimate_cutoffs(ScoredWindow(_load_scored(spark, data_dir)))


def merchant_category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and probabilities of customer transitions between merchant categories."""
    return diagnostics.category_transitions(ScoredWindow(_load_scored(spark, data_dir)))


def feed_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch row count, fraud count and amount of feed records too late for the 15-day sliding window."""
    return late_arrivals(InputTables(spark, data_dir).feed)
