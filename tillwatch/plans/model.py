"""Queries for fraud classifier data preparation, training, scoring, evaluation and explainability.

Queries that apply the classifier load it from `warehouse`, training it first if no saved model exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.forensics import reports
from tillwatch.forensics.decision import DECISION_COLUMNS, SIGNALS
from tillwatch.forensics.publish import run_detection, publish, backtest_windows
from tillwatch.forensics.window import FORENSIC_INPUTS
from tillwatch.medallion.gold import rebuild_gold
from tillwatch.medallion.loader import adopt_history
from tillwatch.medallion.rules import Watchlists
from tillwatch.model import dataset, drift, evaluation, explain
from tillwatch.model.classifier import FraudModel, train
from tillwatch.model.dataset import TimeSplit
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.warehouse import Warehouse


def _build_split(spark: SparkSession, data_dir: str) -> TimeSplit:
    return dataset.split_features(InputTables(spark, data_dir).history)


def _ensure_gold_and_model(inputs: InputTables, tables: Warehouse) -> None:
    """Build the gold table from history and train the classifier on it, skipping whichever already exists."""
    if not tables.gold.exists():
        rebuild_gold(inputs.history, Watchlists(inputs.watchlists), tables.gold)
    if not FraudModel.is_stored(tables.spark, tables.model_path):
        train(dataset.split_gold(tables.gold.read())).save(
            tables.spark, tables.model_path
        )


def _get_or_train_model(tables: Warehouse, split: TimeSplit) -> FraudModel:
    if FraudModel.is_stored(tables.spark, tables.model_path):
        return FraudModel.load(tables.spark, tables.model_path)
    return train(split).save(tables.spark, tables.model_path)


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled rows from before the last 15 days, with the 21 features and balanced class weights."""
    return dataset.build_training_table(InputTables(spark, data_dir).history)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction to the training, validation (early stopping) or holdout set, or mark it unused."""
    return dataset.assign_splits(InputTables(spark, data_dir).history)


def fraud_model_train(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Train the classifier on all but the last 15 days, overwrite the saved model and return a training report."""
    split = _build_split(spark, data_dir)
    return evaluation.build_training_report(
        train(split).save(spark, Warehouse.at(spark, warehouse).model_path), split
    )


def fraud_model_score_recent(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the saved classifier and predict the fraud probability of each transaction in the last 15 days."""
    split = _build_split(spark, data_dir)
    model_path = Warehouse.at(spark, warehouse).model_path
    if not FraudModel.is_stored(spark, model_path):
        train(split).save(spark, model_path)
    scored_df = FraudModel.load(spark, model_path).score(split.recent)
    return scored_df.select(
        "transaction_id",
        "transaction_timestamp",
        "is_fraud",
        "predicted_is_fraud",
        "ai_fraud_score",
    )


def model_training_curve(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return training loss, validation loss and validation ROC AUC for each training iteration."""
    split = _build_split(spark, data_dir)
    return evaluation.compute_training_curve(
        _get_or_train_model(Warehouse.at(spark, warehouse), split), split
    )


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training set and the last 15 days to indicate when to retrain."""
    return drift.measure_input_drift(_build_split(spark, data_dir))


def model_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new classifier's confusion matrix, precision, recall, ROC AUC and log loss on the 15-day holdout."""
    split = _build_split(spark, data_dir)
    return evaluation.build_holdout_report(train(split).score(split.recent))


def model_global_explanation(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank features by mean absolute Shapley value over the last 15 days."""
    split = _build_split(spark, data_dir)
    return explain.compute_feature_importance(
        split.recent, _get_or_train_model(Warehouse.at(spark, warehouse), split)
    )


def model_permutation_importance(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each feature's permutation importance as the drop in ROC AUC on the last 15 days."""
    split = _build_split(spark, data_dir)
    return evaluation.compute_permutation_importance(
        _get_or_train_model(Warehouse.at(spark, warehouse), split), split.recent
    )


def model_row_explanations(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return per-feature contributions to the fraud log-odds of each transaction in the last 15 days."""
    split = _build_split(spark, data_dir)
    contributions_df = explain.with_contributions(
        split.recent, _get_or_train_model(Warehouse.at(spark, warehouse), split)
    )
    return contributions_df.select(
        "transaction_id",
        "ai_fraud_score",
        "base_log_odds",
        "contributions",
        "top_feature",
    )


def behaviour_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier's holdout metrics with and without the five history features."""
    return evaluation.run_ablation(_build_split(spark, data_dir))


def model_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ROC AUC on each of the last three 15-day windows, retraining the model before each window."""
    return evaluation.run_backtest(_build_split(spark, data_dir))


def published_decision_table(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish scores, signals and decisions for the last 15 days of the gold table, building it first if missing."""
    tables = Warehouse.at(spark, warehouse)
    _ensure_gold_and_model(InputTables(spark, data_dir), tables)
    return publish(tables)


def published_dashboard_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate the published decisions overall and by attack type, country, merchant category and day."""
    tables = Warehouse.at(spark, warehouse)
    if not tables.published.exists():
        published_decision_table(spark, data_dir, tables.root)
    return reports.dashboard(tables.published.read())


def daily_detection_run(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest new raw records, score them with the existing classifier and advance the published window."""
    inputs = InputTables(spark, data_dir)
    tables = Warehouse.at(spark, warehouse)
    watchlists = Watchlists(inputs.watchlists)
    adopt_history(inputs.history, watchlists, tables)
    if not tables.published.exists():
        published_decision_table(spark, data_dir, tables.root)
    signal_columns = {"stat_iso_score", *(signal.column for signal in SIGNALS)}
    return run_detection(inputs.raw, watchlists, tables).select(
        *(
            "transaction_id",
            "ingested_at",
            "transaction_timestamp",
            "is_fraud",
            "amount_clean",
        ),
        *("velocity_24h", "device_risk_score", "sql_baseline_flag", "ai_fraud_score"),
        *(name for name in schemas.PUBLISHED.names if name in signal_columns),
        *DECISION_COLUMNS,
    )


def decision_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest end-to-end block rate, recall and false positives on each of the last three 15-day windows."""
    history_df = InputTables(spark, data_dir).history
    forensic_columns = [name for name in FORENSIC_INPUTS if name in history_df.columns]
    return backtest_windows(dataset.split_features(history_df, forensic_columns))
