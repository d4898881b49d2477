"""Aggregate reports on transaction decisions. Amounts are summed without currency conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.forensics.decision import BLOCKED, CHALLENGED, CLEARED
from tillwatch.functions import clock

# Each metric is defined once, over the output of `_with_outcome_flags`, so it is consistent across reports.
METRIC_EXPRESSIONS = {
    "txn_rows": "count(*)",
    "customers": "count(DISTINCT group_key)",
    "fraud_rows": "count_if(fraud)",
    "honest_rows": "count_if(honest)",
    "blocked_rows": "count_if(blocked)",
    "challenged_rows": "count_if(challenged)",
    "cleared_rows": "count_if(cleared)",
    "frauds_blocked": "count_if(fraud AND blocked)",
    "frauds_challenged": "count_if(fraud AND challenged)",
    "frauds_missed": "count_if(fraud AND cleared)",
    "honest_blocked": "count_if(honest AND blocked)",
    "honest_challenged": "count_if(honest AND challenged)",
    "fraud_rate": "count_if(fraud) / count(*)",
    "stop_rate": "count_if(NOT cleared) / count(*)",
    "block_rate": "try_divide(count_if(fraud AND blocked), count_if(fraud))",
    "fraud_recall": "try_divide(count_if(fraud AND NOT cleared), count_if(fraud))",
    "amount_total": "zeroifnull(sum(amount_clean))",
    "fraud_amount": "zeroifnull(sum(amount_clean) FILTER (WHERE fraud))",
    "blocked_amount": "zeroifnull(sum(amount_clean) FILTER (WHERE blocked))",
    "cleared_amount": "zeroifnull(sum(amount_clean) FILTER (WHERE cleared))",
    "missed_amount": "zeroifnull(sum(amount_clean) FILTER (WHERE fraud AND cleared))",
    "mean_score": "avg(composite_risk_score)",
    "max_score": "max(composite_risk_score)",
    "top_transaction_id": "min(struct(-composite_risk_score AS risk, transaction_id)).transaction_id",
}
# Grouping columns for each dashboard breakdown.
BREAKDOWNS = {
    "total": [],
    "attack": ["attack_type"],
    "country": ["merchant_country"],
    "category": ["merchant_category_code"],
    "country_category": ["merchant_country", "merchant_category_code"],
    "day": ["txn_date"],
}


def decisions_by_label(decided: DataFrame) -> DataFrame:
    """Count labelled transactions by decision and true label."""
    return (
        decided.dropna(subset="is_fraud")
        .groupBy("final_ciso_decision", "is_fraud")
        .agg(*_metric_columns("txn_rows"))
    )


def risk_bands(decided: DataFrame) -> DataFrame:
    """Aggregate volume, fraud count, amounts and mean score per risk band, ranked by volume."""
    metrics = _metric_columns(
        "txn_rows", "fraud_rows", "amount_total", "fraud_amount", "mean_score"
    )
    bands_df = _with_outcome_flags(decided).groupBy("risk_band").agg(*metrics)
    return bands_df.withColumn("size_rank", _rank_by(F.desc("txn_rows"), "risk_band"))


def signal_counts(decided: DataFrame) -> DataFrame:
    """Count total and fraudulent transactions by the number of signals triggered."""
    return (
        _with_outcome_flags(decided)
        .groupBy("stat_signal_count")
        .agg(*_metric_columns("txn_rows", "fraud_rows"))
    )


def management_summary(decided: DataFrame) -> DataFrame:
    """Return a one-row summary of outcomes for fraudulent and legitimate transactions, with total and missed amounts."""
    fraud_metrics = _metric_columns(
        "txn_rows", "fraud_rows", "frauds_blocked", "frauds_challenged", "frauds_missed"
    )
    decision_metrics = _metric_columns(
        "honest_blocked", "honest_challenged", "cleared_rows"
    )
    summary_metrics = _metric_columns(
        "block_rate", "fraud_recall", "amount_total", "missed_amount"
    )
    return (
        _with_outcome_flags(decided)
        .agg(*fraud_metrics, *decision_metrics, *summary_metrics)
        .withColumnRenamed("fraud_recall", "overall_recall")
    )


def volume_only_summary(df: DataFrame) -> DataFrame:
    """Return the `management_summary` for rows without decisions: volumes only, with all other metrics null."""
    summary_df = management_summary(
        df.withColumn("final_ciso_decision", F.lit(None).cast("string"))
    )
    null_fields = summary_df.drop("txn_rows", "fraud_rows", "amount_total").dtypes
    return summary_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in null_fields}
    )


def dashboard(decided: DataFrame) -> DataFrame:
    """Compute the dashboard totals and all five breakdowns in a single aggregation."""
    group_cols = list(
        dict.fromkeys(name for cols in BREAKDOWNS.values() for name in cols)
    )
    grouping_set = F.array_compact(
        F.array(*(F.when(F.grouping(name) == 0, name) for name in group_cols))
    )
    breakdown = F.coalesce(
        *(
            F.when(grouping_set == F.lit(cols), label)
            for label, cols in BREAKDOWNS.items()
        )
    )
    metric_names = [
        "txn_rows",
        "fraud_rows",
        "blocked_rows",
        "challenged_rows",
        "cleared_rows",
    ]
    metric_names += [
        "frauds_blocked",
        "frauds_challenged",
        "honest_blocked",
        "block_rate",
        "fraud_recall",
    ]
    metric_names += ["amount_total", "fraud_amount", "missed_amount"]
    dated_df = _with_outcome_flags(decided).withColumn(
        "txn_date", clock.utc_date("transaction_timestamp")
    )
    grouped = dated_df.groupingSets(list(BREAKDOWNS.values()), *group_cols)
    return grouped.agg(
        breakdown.alias("breakdown"), *_metric_columns(*metric_names)
    ).select("breakdown", *group_cols, *metric_names)


def summarize_by_attack_type(decided: DataFrame) -> DataFrame:
    """Aggregate decisions and amounts per attack type, regardless of the fraud label."""
    count_metrics = _metric_columns(
        "txn_rows", "customers", "blocked_rows", "challenged_rows", "cleared_rows"
    )
    summary_metrics = _metric_columns("stop_rate", "amount_total", "cleared_amount")
    return (
        _with_outcome_flags(decided)
        .groupBy("attack_type")
        .agg(*count_metrics, *summary_metrics)
    )


def summarize_by_country_and_category(decided: DataFrame) -> DataFrame:
    """Compute metrics by country, by merchant category and by both in a single aggregation."""
    country = "merchant_country"
    category = "merchant_category_code"
    breakdown = (
        F.when(F.grouping(category) == 1, "country")
        .when(F.grouping(country) == 1, "category")
        .otherwise("both")
    )
    metric_names = (
        "txn_rows",
        "fraud_rows",
        "blocked_rows",
        "fraud_rate",
        "amount_total",
        "fraud_amount",
    )
    grouped = _with_outcome_flags(decided).groupingSets(
        [[country], [category], [country, category]], country, category
    )
    return grouped.agg(
        breakdown.alias("breakdown"), *_metric_columns(*metric_names)
    ).select("breakdown", country, category, *metric_names)


def daily_trend(decided: DataFrame) -> DataFrame:
    """Aggregate decisions, recall and missed fraud amount per UTC transaction date."""
    count_metrics = _metric_columns(
        "txn_rows", "blocked_rows", "challenged_rows", "fraud_rows"
    )
    summary_metrics = _metric_columns(
        "block_rate", "fraud_recall", "amount_total", "missed_amount"
    )
    return (
        _with_outcome_flags(decided)
        .groupBy(clock.utc_date("transaction_timestamp").alias("txn_date"))
        .agg(*count_metrics, *summary_metrics)
    )


def summarize_by_verdict_and_decision(decided: DataFrame) -> DataFrame:
    """Summarize fraudulent and legitimate transactions by rule verdict and final decision."""
    grouped = _with_outcome_flags(decided).groupBy(
        "sql_baseline_flag", "final_ciso_decision"
    )
    return grouped.agg(
        *_metric_columns("txn_rows", "fraud_rows", "honest_rows", "fraud_amount")
    )


def riskiest_customers(decided: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top N customers by risk. Each task keeps its own top N, which avoids a global sort."""
    metric_names = (
        "max_score",
        "txn_rows",
        "blocked_rows",
        "challenged_rows",
        "blocked_amount",
        "top_transaction_id",
    )
    customers_df = (
        _with_outcome_flags(decided)
        .groupBy(F.col("group_key").alias("customer_id"))
        .agg(*_metric_columns(*metric_names))
    )
    sort_cols = (F.desc("max_score"), F.desc("blocked_rows"), "customer_id")
    return (
        customers_df.orderBy(*sort_cols)
        .limit(top_n)
        .select(_rank_by(*sort_cols).alias("risk_rank"), "*")
    )


def _with_outcome_flags(decided: DataFrame) -> DataFrame:
    label = F.col("is_fraud")
    decision = F.col("final_ciso_decision")
    return decided.withColumns(
        {
            "fraud": label == 1,
            "honest": label == 0,
            "blocked": decision == BLOCKED,
            "challenged": decision == CHALLENGED,
            "cleared": decision == CLEARED,
        }
    )


def _metric_columns(*names: str) -> list[Column]:
    return [F.expr(METRIC_EXPRESSIONS[name]).alias(name) for name in names]


def _rank_by(*sort_cols: Column | str) -> Column:
    """Return a row number over an unpartitioned window. Intended for small, aggregated reports."""
    return F.row_number().over(Window.orderBy(*sort_cols)).cast("long")
