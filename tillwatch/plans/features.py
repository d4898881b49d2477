"""Queries on the silver history: individual gold features, rule verdicts and audits of both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.clock import get_max_timestamp_micros
from tillwatch.functions.columns import alias_columns
from tillwatch.medallion import features, quality, repair, rules
from tillwatch.medallion.gold import with_features_per_load
from tillwatch.model.dataset import WINDOW
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.tables import Table
from tillwatch.sources.warehouse import Warehouse


def _screen_history(inputs: InputTables) -> DataFrame:
    return rules.with_rule_verdict(inputs.history, rules.Watchlists(inputs.watchlists))


def _backfill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_features_per_load(
        InputTables(spark, data_dir).history.select(*features.HISTORY_INPUTS)
    )


def _get_or_create_feature_table(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> Table:
    """Return the feature table. If it does not exist, backfill it with what incremental runs would have written."""
    table = Warehouse.at(spark, warehouse).dated_table(
        "incremental_features", repair.FEATURE_SCHEMA
    )
    if not table.exists():
        table.replace(_backfill_features(spark, data_dir))
    return table


def transaction_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account age, hour, weekday, amount ratios and the postcode, country and new-account flags."""
    return InputTables(spark, data_dir).history.select(
        "transaction_id", *alias_columns(**features.row_features())
    )


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer's other transactions in each transaction's trailing 1-hour and 24-hour windows."""
    features_df = features.with_history_features(
        InputTables(spark, data_dir).history, [features.velocity], of_device=[]
    )
    return features_df.select("transaction_id", "velocity_1h", "velocity_24h")


def customer_recent_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minutes since the customer's previous transaction and the amount's ratio to the mean of the previous ten."""
    features_df = features.with_history_features(
        InputTables(spark, data_dir).history, [features.recent_behaviour], of_device=[]
    )
    return features_df.select(
        "transaction_id", "time_since_last_txn", "avg_amount_deviation"
    )


def device_usage_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other transactions on the same device as of each transaction."""
    features_df = features.with_history_features(
        InputTables(spark, data_dir).history, of_customer=[]
    )
    return features_df.select("transaction_id", "device_id", "device_risk_score")


def baseline_rule_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's watchlist flags, threat flags and baseline rule verdict."""
    return _screen_history(InputTables(spark, data_dir)).select(
        "transaction_id", *rules.RULE_COLUMNS
    )


def watchlist_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matching transaction, customer and fraud counts and total amount for each watchlist entry."""
    inputs = InputTables(spark, data_dir)
    return rules.count_watchlist_hits(inputs.history, inputs.watchlists)


def baseline_recall_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the baseline rules' blocked frauds, detected frauds and false-positive blocks per 15-day window."""
    inputs = InputTables(spark, data_dir)
    return rules.compute_recall_by_window(
        _screen_history(inputs),
        get_max_timestamp_micros(inputs.history, "transaction_timestamp"),
        WINDOW,
    )


def placeholder_verdict_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fraudulent and legitimate transactions challenged only because of a placeholder postcode."""
    inputs = InputTables(spark, data_dir)
    return quality.measure_placeholder_impact(
        inputs.history, rules.Watchlists(inputs.watchlists)
    )


def gold_incremental_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history features in one job, matching what an incremental run after each load would have written."""
    return _backfill_features(spark, data_dir).select(
        "transaction_id", "ingested_at", *features.HISTORY_FEATURES
    )


def incremental_feature_drift(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Measure, per load, how much incremental runs undercount compared with a full rebuild."""
    return repair.measure_feature_drift(
        _get_or_create_feature_table(spark, data_dir, warehouse).read()
    )


def gold_late_row_repair(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Correct the velocity counts in the incremental feature table and return the changes."""
    return repair.repair_velocity(
        _get_or_create_feature_table(spark, data_dir, warehouse)
    )
