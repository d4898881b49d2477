"""Classifier evaluation on held-out data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import clock
from tillwatch.functions.columns import bigint_literal, alias_columns
from tillwatch.model.classifier import (
    FRAUD_THRESHOLD,
    BoostingParams,
    FraudModel,
    train,
)
from tillwatch.model.dataset import (
    BASELINE_FEATURES,
    FEATURES,
    TimeSplit,
    is_validation,
)
from tillwatch.model.explain import log_odds_by_tree
from tillwatch.operators.ranking import compute_binary_metrics, negative_log_likelihood
from tillwatch.session import union_variants
from tillwatch.sources.folders import stage

FEATURE_SETS = {"all": FEATURES, "baseline": BASELINE_FEATURES}

_ROWS_PER_PERMUTATION_GROUP = 1_000


def build_training_report(model: FraudModel, split: TimeSplit) -> DataFrame:
    """Report the training cutoff, row counts, number of retained trees and validation ROC AUC."""
    report_columns = alias_columns(
        cutoff=clock.timestamp_literal(split.cutoff),
        training_rows=bigint_literal(split.counts.rows),
        fraud_rows=bigint_literal(split.counts.frauds),
        rounds=bigint_literal(model.trees.getNumTrees),
        validation_auc=F.col("roc_auc"),
    )
    return _compute_metrics(model.score(split.training.filter(is_validation()))).select(
        report_columns
    )


def compute_training_curve(model: FraudModel, split: TimeSplit) -> DataFrame:
    """Compute a saved model's class-weighted fit and validation loss and validation ROC AUC per boosting round."""

    def append_running_sum(acc: Column, x: Column) -> Column:
        return F.array_append(acc, F.zeroifnull(F.try_element_at(acc, F.lit(-1))) + x)

    cumulative_log_odds = F.aggregate(
        log_odds_by_tree(split.rows.sparkSession, model),
        F.array().cast("array<double>"),
        append_running_sum,
    )
    split_columns = alias_columns(held_back=is_validation(), weight=split.class_weight)
    round_columns = F.posexplode(cumulative_log_odds).alias("tree", "log_odds")
    rounds_df = model.with_leaves(split.training).select(
        "is_fraud", *split_columns, round_columns
    )
    rounds_df = rounds_df.withColumn(
        "ai_fraud_score", 1 / (1 + F.exp(-F.col("log_odds")))
    )

    def weighted_log_loss(condition: Column) -> Column:
        weight = F.when(condition, F.col("weight"))
        score = F.col("ai_fraud_score")
        return F.sum(
            weight
            * negative_log_likelihood(
                F.when(F.col("is_fraud") == 1, score).otherwise(1 - score)
            )
        ) / F.sum(weight)

    in_validation = F.col("held_back")
    loss_aggs = alias_columns(
        training_rows=F.count("*"),
        fit_loss=weighted_log_loss(~in_validation),
        validation_loss=weighted_log_loss(in_validation),
    )
    auc_df = _compute_metrics(rounds_df.filter(in_validation), ["tree"]).select(
        "tree", F.col("roc_auc").alias("validation_auc")
    )
    curve_df = rounds_df.groupBy("tree").agg(*loss_aggs).join(auc_df, "tree", "left")
    return curve_df.select(
        (F.col("tree") + bigint_literal(1)).alias("round_no"), *curve_df.columns[1:]
    )


def build_holdout_report(scored_df: DataFrame) -> DataFrame:
    """Report the confusion matrix, precision, recall, ROC AUC and log loss for the labelled rows."""
    column_mapping = {
        "positives": "fraud_rows",
        "precision": "fraud_precision",
        "recall": "fraud_recall",
    }
    return (
        _compute_metrics(scored_df)
        .drop("average_precision")
        .withColumnsRenamed(column_mapping)
    )


def run_ablation(
    split: TimeSplit, settings: BoostingParams = BoostingParams()
) -> DataFrame:
    """Train one model per feature set on the same rows and evaluate each on the same holdout."""

    def evaluate_feature_set(name: str) -> DataFrame:
        report_columns = alias_columns(
            feature_set=F.lit(name),
            features=bigint_literal(len(FEATURE_SETS[name])),
            holdout_rows=F.col("labelled_rows"),
            holdout_frauds=F.col("positives"),
            roc_auc=F.col("roc_auc"),
            fraud_recall=F.col("recall"),
        )
        return _compute_metrics(
            train(split, FEATURE_SETS[name], settings).score(split.recent)
        ).select(report_columns)

    return union_variants(split.rows.sparkSession, evaluate_feature_set, FEATURE_SETS)


def run_backtest(
    latest_split: TimeSplit,
    num_windows: int = 3,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Test on each of the last `num_windows` windows, training on earlier rows. Window 1 is `latest_split`."""

    def evaluate_window(window_no: int) -> DataFrame:
        split = latest_split.earlier(window_no - 1)
        report_columns = alias_columns(
            window_no=bigint_literal(window_no),
            window_start=clock.timestamp_literal(split.cutoff),
            training_rows=bigint_literal(split.counts.rows),
            test_rows=F.col("labelled_rows"),
            test_frauds=F.col("positives"),
            roc_auc=F.when(F.lit(split.counts.can_teach), F.col("roc_auc")),
        )
        if not split.counts.can_teach:
            return _compute_metrics(
                split.recent.withColumn("ai_fraud_score", F.lit(0.0))
            ).select(report_columns)
        return _compute_metrics(
            train(split, settings=settings).score(split.recent)
        ).select(report_columns)

    return union_variants(
        latest_split.rows.sparkSession, evaluate_window, range(1, num_windows + 1)
    )


def compute_permutation_importance(model: FraudModel, df: DataFrame) -> DataFrame:
    """Compute the ROC AUC with each feature permuted, and its drop from the unpermuted baseline.

    Values are permuted within small random groups to avoid a global sort or join.
    """
    num_groups = math.ceil(df.count() / _ROWS_PER_PERMUTATION_GROUP) or 1
    group_id = F.pmod(F.xxhash64("transaction_id", "_copy"), num_groups)
    group_window = Window.partitionBy(group_id).orderBy(
        F.xxhash64("_copy", "transaction_id")
    )
    feature_struct = F.struct(*model.features)
    # Row IDs distinguish duplicates. Stage them so a retried task produces the same permutation.
    numbered_df = stage(df.withColumn("_copy", F.monotonically_increasing_id()))
    paired_df = numbered_df.withColumn(
        "_other",
        F.coalesce(
            F.lead(feature_struct).over(group_window),
            F.first(feature_struct).over(group_window),
        ),
    )

    feature = F.col("feature")
    permuted_columns = {
        name: F.when(feature == name, F.col("_other")[name]).otherwise(F.col(name))
        for name in model.features
    }
    variants_df = paired_df.withColumn(
        "feature", F.explode(F.lit([None, *model.features]))
    ).withColumns(permuted_columns)
    metrics_df = _compute_metrics(model.score(variants_df), by=["feature"])
    baseline_auc = F.max(F.when(feature.isNull(), F.col("roc_auc"))).over(
        Window.partitionBy()
    )
    return metrics_df.select(
        "feature", "roc_auc", (baseline_auc - F.col("roc_auc")).alias("auc_lost")
    ).dropna(subset="feature")


def _compute_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return compute_binary_metrics(
        scored_df, "ai_fraud_score", "is_fraud", FRAUD_THRESHOLD, by
    )
