"""Streaming queries that process an input table's available files into a target table and return that table.

Rerunning a query with the same `warehouse` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.forensics.decision import DECISION_COLUMNS
from tillwatch.forensics.window import with_fraud_score
from tillwatch.medallion.features import HISTORY_FEATURES
from tillwatch.medallion.rules import Watchlists
from tillwatch.model.classifier import FraudModel, train
from tillwatch.model.dataset import split_features
from tillwatch.sources.inputs import (
    RAW_TRANSACTIONS,
    SCORED_TRANSACTIONS,
    SILVER_HISTORY,
    InputTables,
)
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import alerts, decisions, scoring, screening


def stream_raw_to_silver(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Clean incoming raw files and append the valid records to the silver table."""
    raw_stream = InputTables(spark, data_dir).stream(RAW_TRANSACTIONS)
    return screening.build_raw_to_silver_job(
        raw_stream, Warehouse.at(spark, warehouse)
    ).drain()


def stream_rule_verdicts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute threat flags and a rule verdict once per incoming transaction."""
    inputs = InputTables(spark, data_dir)
    tables = Warehouse.at(spark, warehouse)
    return screening.build_rule_verdicts_job(
        inputs.stream(RAW_TRANSACTIONS), Watchlists(inputs.watchlists), tables
    ).drain()


def stream_hourly_verdict_totals(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain the row count, fraud count and total amount per hour and rule verdict."""
    inputs = InputTables(spark, data_dir)
    tables = Warehouse.at(spark, warehouse)
    return screening.build_hourly_verdict_totals_job(
        inputs.stream(SILVER_HISTORY), Watchlists(inputs.watchlists), tables
    ).drain()


def stream_customer_baselines(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain per-customer baselines: mean and standard deviation of amount and hour, and mean balance."""
    silver_stream = InputTables(spark, data_dir).stream(SILVER_HISTORY)
    return screening.build_customer_baselines_job(
        silver_stream, Warehouse.at(spark, warehouse)
    ).drain()


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert an alert for each transaction that is at least its customer's fifth within an hour."""
    silver_stream = InputTables(spark, data_dir).stream(SILVER_HISTORY)
    return alerts.build_velocity_alerts_job(
        silver_stream, Warehouse.at(spark, warehouse)
    ).drain()


def stream_ring_alerts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert an alert for each device or IP address shared by eight or more customers."""
    silver_stream = InputTables(spark, data_dir).stream(SILVER_HISTORY)
    return alerts.build_ring_alerts_job(
        silver_stream, Warehouse.at(spark, warehouse)
    ).drain()


def stream_history_features(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute history features for each incoming transaction from its own load and all earlier loads."""
    silver_stream = InputTables(spark, data_dir).stream(SILVER_HISTORY)
    features_df = scoring.build_history_features_job(
        silver_stream, Warehouse.at(spark, warehouse)
    ).drain()
    return features_df.select("transaction_id", "ingested_at", *HISTORY_FEATURES)


def stream_model_scoring(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Score incoming raw records with the saved classifier, first training one on the history if none exists."""
    inputs = InputTables(spark, data_dir)
    tables = Warehouse.at(spark, warehouse)
    if not FraudModel.is_stored(spark, tables.model_path):
        train(split_features(inputs.history)).save(spark, tables.model_path)
    scores_df = scoring.build_model_scores_job(
        inputs.stream(RAW_TRANSACTIONS), inputs.history, tables
    ).drain()
    return scores_df.select(
        "transaction_id", "is_fraud", "ai_fraud_score", "is_blocked"
    )


def stream_live_decisions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Block, challenge or clear each incoming scored transaction, using a 15-day lookback window."""
    scored_stream = with_fraud_score(
        InputTables(spark, data_dir).stream(SCORED_TRANSACTIONS)
    )
    decisions_df = decisions.build_live_decisions_job(
        scored_stream, Warehouse.at(spark, warehouse)
    ).drain()
    return decisions_df.select(
        "transaction_id", "transaction_timestamp", "ai_fraud_score", *DECISION_COLUMNS
    )
