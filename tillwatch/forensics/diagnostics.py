"""Diagnostic reports on the decision inputs: model scores, signal flags and thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.forensics import statistics as stats
from tillwatch.forensics.decision import is_blocked_by_model
from tillwatch.forensics.signals import (
    CUTOFF_PERCENTILES,
    RARE_PATH_THRESHOLD,
    ScoredWindow,
)
from tillwatch.functions.columns import (
    aggregate_report_rows,
    bigint_literal,
    flag,
    alias_columns,
)
from tillwatch.operators.quantiles import compute_exact_quantiles
from tillwatch.sources.folders import stage

SWEEP_PERCENTILES = (85, 90, 93, 95, 97)

# The sketch's relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000
_MAX_SKETCHES = 4_096


def signal_precision(signals_df: DataFrame) -> DataFrame:
    """Report each signal's trigger count, precision, recall, frauds caught, and how many of those the model would not block."""
    is_fraud = F.col("is_fraud") == 1
    is_unblocked_fraud = is_fraud & ~is_blocked_by_model()
    fraud_count = F.count_if(is_fraud)

    def build_report_row(name: str) -> dict[str, Column]:
        is_triggered = F.col(name) == 1
        return {
            "signal_name": F.lit(name),
            "fired_rows": F.count_if(is_triggered),
            "frauds_caught": F.count_if(is_triggered & is_fraud),
            "frauds_below_model": F.count_if(is_triggered & is_unblocked_fraud),
            "all_frauds": fraud_count,
        }

    report_df = aggregate_report_rows(
        signals_df,
        [
            build_report_row(name)
            for name in signals_df.columns
            if name.startswith("stat_is_")
        ],
    )
    rates = {
        "fraud_precision": F.try_divide("frauds_caught", "fired_rows"),
        "fraud_recall": F.try_divide("frauds_caught", "all_frauds"),
    }
    return report_df.withColumns(rates).drop("all_frauds")


def threshold_sweep(
    scored: DataFrame, percents: Sequence[int] = SWEEP_PERCENTILES
) -> DataFrame:
    """Report alert volume, recall and precision when flagging scores at or above each percentile."""
    is_fraud = F.col("is_fraud") == 1

    def build_report_row(percentile: int, threshold: Column) -> dict[str, Column]:
        is_flagged = F.col("ai_fraud_score") >= threshold
        flagged_count = F.count_if(is_flagged)
        true_positives = F.count_if(is_flagged & is_fraud)
        return {
            "quantile_pct": bigint_literal(percentile),
            "threshold": threshold,
            "flagged_rows": flagged_count,
            "frauds_caught": true_positives,
            "fraud_recall": F.try_divide(true_positives, F.count_if(is_fraud)),
            "fraud_precision": F.try_divide(true_positives, flagged_count),
        }

    return aggregate_report_rows(
        scored,
        [
            build_report_row(*cutoff)
            for cutoff in _score_quantiles(scored, percents).items()
        ],
    )


def score_distribution(scored: DataFrame) -> DataFrame:
    """Return the row count and the score's mean, standard deviation, minimum, maximum and exact quartiles."""
    score = F.col("ai_fraud_score")
    aggregations = alias_columns(
        txn_rows=F.count("*"),
        score_mean=F.avg(score),
        score_std=F.stddev_samp(score),
        score_min=F.min(score),
        **{
            f"score_p{percentile}": value
            for percentile, value in _score_quantiles(scored, (25, 50, 75)).items()
        },
        score_max=F.max(score),
    )
    return scored.agg(*aggregations)


def estimate_cutoffs(window: ScoredWindow) -> DataFrame:
    """Approximate all decision and threshold sweep percentiles in a single pass using quantile sketches."""
    report_rows = []
    for column, cutoff in CUTOFF_PERCENTILES.items():
        percentiles = (
            [cutoff, *SWEEP_PERCENTILES] if column == "ai_fraud_score" else [cutoff]
        )
        approx_quantiles = F.percentile_approx(
            column, [percentile / 100 for percentile in percentiles], _SKETCH_ACCURACY
        )
        for i, percentile in enumerate(percentiles):
            key_columns = {
                "metric": F.lit(column),
                "quantile_pct": bigint_literal(percentile),
            }
            report_rows.append(
                key_columns
                | {"txn_rows": F.count("*"), "threshold": approx_quantiles[i]}
            )
    statistics_df = window.statistics(
        stats.category_entropy, keep=["ai_fraud_score", "stat_mahalanobis_score"]
    )
    return aggregate_report_rows(statistics_df.coalesce(_MAX_SKETCHES), report_rows)


def category_transitions(window: ScoredWindow) -> DataFrame:
    """Compute Markov chain counts and probabilities for customer transitions between merchant categories."""
    transitions_df = stage(
        window.statistics(stats.category_move, keep=["is_fraud"])
        .dropna(subset="to_category")
        .groupBy("from_category", "to_category")
        .agg(
            *alias_columns(
                moves=F.count("*"), fraud_moves=F.count_if(F.col("is_fraud") == 1)
            )
        )
    )
    outgoing_totals_df = transitions_df.groupBy("from_category").agg(
        F.sum("moves").alias("all_moves")
    )
    metrics = {
        "probability": F.col("moves") / F.col("all_moves"),
        "is_rare": flag(F.col("moves") < RARE_PATH_THRESHOLD),
    }
    return (
        transitions_df.join(outgoing_totals_df, "from_category")
        .withColumns(metrics)
        .drop("all_moves")
    )


def _score_quantiles(scored: DataFrame, percents: Sequence[int]) -> dict[int, Column]:
    quantiles = compute_exact_quantiles(scored, {"ai_fraud_score": percents})
    return {
        percentile: F.lit(value).cast("double")
        for (_, percentile), value in quantiles.items()
    }
