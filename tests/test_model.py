"""Test the fraud classifier's training data selection, holdout performance and explanations."""

import json
import math
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    roc_auc,
    rows_of,
    run_sql,
)
from tillwatch.model import dataset, evaluation, explain
from tillwatch.model.classifier import BoostingParams, FraudModel, train
from tillwatch.model.dataset import FEATURES, TEXT_FEATURES, TimeSplit
from tillwatch.model.drift import measure_input_drift
from tillwatch.plans import model as model_plans
from tillwatch.plans import model_sql
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.warehouse import Warehouse

FAST_BOOSTING_PARAMS = BoostingParams(most_trees=3, depth=3)
UNINFORMATIVE_FEATURES = (
    "currency_code",
    "transaction_type",
    "card_network",
    "card_type",
    "entry_mode",
    "day_of_week",
)


@pytest.fixture(scope="module")
def split(spark):
    return dataset.split_features(InputTables(spark, get_data_dir("sf0.1")).history)


@pytest.fixture(scope="module")
def trained(spark):
    """Train the classifier on the large sample and return its warehouse and training report."""
    warehouse = Warehouse.at(spark)
    return (
        warehouse,
        model_plans.fraud_model_train(
            spark, get_data_dir("sf0.1"), warehouse.root
        ).first(),
    )


@pytest.fixture(scope="module")
def model(spark, trained):
    warehouse, _ = trained
    return FraudModel.load(spark, warehouse.model_path)


@pytest.fixture(scope="module")
def odd_split(odd):
    return dataset.split_features(odd.history)


def collect_scores(model, df) -> list[tuple]:
    return rows_of(model.score(df).select("transaction_id", "ai_fraud_score"))


def test_each_transaction_is_assigned_to_exactly_one_split(spark, odd):
    expected_sql = f"""SELECT DISTINCT transaction_id, CASE
        WHEN transaction_timestamp >= {model_sql.HOLDOUT_START} THEN 'holdout'
        WHEN transaction_id IN (SELECT transaction_id FROM ({model_sql.WEIGHTED_TRAINING_ROWS})) THEN 'fit'
        ELSE 'excluded' END FROM silver_history"""
    splits_df = (
        model_plans.train_validation_split(spark, odd.folder)
        .replace("validation", "fit")
        .drop("is_fraud")
    )
    assert_same_rows(rows_of(splits_df), rows_of(run_sql(expected_sql, odd.folder)))


def test_validation_split_contains_about_20_percent_of_each_class(spark):
    df = model_plans.train_validation_split(spark, get_data_dir("sf0.1")).where(
        F.col("side").isin("fit", "validation")
    )
    for _, total, validation_count in (
        df.groupBy("is_fraud").agg(F.count("*"), F.count_if(df.side != "fit")).collect()
    ):
        assert abs(validation_count / total - 0.2) < 2 / math.sqrt(total)


def test_training_stops_early_and_meets_auc_threshold(trained, split):
    _, report = trained
    assert (report.training_rows, report.fraud_rows) == split.counts[:2]
    assert 1 < report.rounds < BoostingParams().most_trees
    assert report.validation_auc > 0.8


def test_training_curve_loss_decreases_and_last_round_matches_saved_model(
    spark, trained, model, split
):
    warehouse, report = trained
    curve = (
        model_plans.model_training_curve(spark, get_data_dir("sf0.1"), warehouse.root)
        .orderBy("round_no")
        .collect()
    )
    assert [row[:2] for row in curve] == [
        (i + 1, report.training_rows) for i in range(report.rounds)
    ]
    assert curve[-1].validation_auc == pytest.approx(report.validation_auc)

    split_cols = {"weight": split.class_weight, "held_back": dataset.is_validation()}
    pdf = (
        model.score(split.training)
        .withColumns(split_cols)
        .select(*split_cols, "is_fraud", "ai_fraud_score")
        .toPandas()
    )
    pdf["loss"] = -np.log(abs(1 - pdf.is_fraud - pdf.ai_fraud_score))
    for metric, subset in (
        ("fit_loss", pdf[~pdf.held_back]),
        ("validation_loss", pdf[pdf.held_back]),
    ):
        assert curve[-1][metric] == pytest.approx(
            np.average(subset.loss, weights=subset.weight)
        )
        assert curve[-1][metric] < min(curve[0][metric], 0.6)


def test_holdout_report_matches_scores_and_meets_metric_thresholds(spark, model, split):
    report = model_plans.model_holdout_evaluation(spark, get_data_dir("sf0.1")).first()
    pdf = (
        model.score(split.recent)
        .select("is_fraud", "ai_fraud_score")
        .dropna()
        .toPandas()
    )
    fraud = pdf.is_fraud == 1
    flagged = pdf.ai_fraud_score > 0.5
    assert (report.true_positives, report.false_positives) == (
        (fraud & flagged).sum(),
        (~fraud & flagged).sum(),
    )
    assert sum(report[2:6]) == report.labelled_rows == len(pdf)
    assert report.roc_auc == pytest.approx(roc_auc(pdf.ai_fraud_score, fraud))
    assert report.roc_auc > 0.8 and report.fraud_recall > 0.6


def test_learns_rare_categories_of_high_cardinality_feature(spark):
    is_fraud = F.col("id") % 41 == 0
    category_code = F.when(is_fraud, 9_000 + F.col("id") % 10).otherwise(
        F.col("id") % 200
    )
    constant_cols = {
        name: F.lit("same" if name in TEXT_FEATURES else 1.0) for name in FEATURES
    }
    key_cols = {
        "transaction_id": F.col("id").cast("string"),
        "transaction_timestamp": F.timestamp_micros("id"),
    }
    signal_cols = {
        "merchant_category_code": category_code.cast("string"),
        "is_fraud": is_fraud.cast("long"),
    }
    split = TimeSplit(
        spark.range(8_000).withColumns(constant_cols | key_cols | signal_cols),
        cutoff=6_000,
    )
    report = evaluation.build_holdout_report(
        train(split, settings=FAST_BOOSTING_PARAMS).score(split.recent)
    ).first()
    assert (report.roc_auc, report.fraud_recall, report.false_positives) == (1, 1, 0)


def test_small_sample_trains_multiple_rounds_and_is_reproducible_across_core_counts(
    spark,
):
    data_dir = get_data_dir("sf0.01")
    warehouse = Warehouse.at(spark)
    assert (
        model_plans.fraud_model_train(spark, data_dir, warehouse.root).first().rounds
        > 2
    )
    scored_df = model_plans.fraud_model_score_recent(spark, data_dir, warehouse.root)
    script = f"""if True:
        import json
        from tillwatch.plans.model import fraud_model_score_recent
        from tillwatch.session import build_session
        spark = build_session("local[1]", {{"spark.sql.shuffle.partitions": "3"}})
        scored = fraud_model_score_recent(spark, {data_dir!r})
        print(json.dumps(scored.select("transaction_id", "ai_fraud_score").collect()))"""
    single_core_scores = json.loads(
        subprocess.check_output(
            [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
        )
    )
    assert_same_rows(
        rows_of(scored_df.select("transaction_id", "ai_fraud_score")),
        map(tuple, single_core_scores),
    )


def test_scores_null_extreme_and_unseen_values(model, split):
    for text, number in ((None, None), ("never seen", 1e308)):
        overrides = {
            name: F.lit(text).cast("string") if name in TEXT_FEATURES else F.lit(number)
            for name in FEATURES
        }
        [(_, score)] = collect_scores(
            model, split.recent.limit(1).withColumns(overrides)
        )
        assert 0 < score < 1


def test_model_is_independent_of_holdout_labels_and_partitioning(odd_split):
    flipped_label = F.when(odd_split.is_recent, 1 - F.col("is_fraud")).otherwise(
        F.col("is_fraud")
    )
    altered_split = TimeSplit(
        odd_split.rows.withColumn("is_fraud", flipped_label).repartition(5),
        odd_split.cutoff,
    )
    baseline, altered = (
        collect_scores(train(s, settings=FAST_BOOSTING_PARAMS), odd_split.recent)
        for s in (odd_split, altered_split)
    )
    assert_same_rows(baseline, altered, tolerance=0)


def test_save_replaces_existing_model(spark, model, odd_split, warehouse):
    with pytest.raises(FileNotFoundError):
        FraudModel.load(spark, warehouse.model_path)
    model.save(spark, warehouse.model_path)
    new_model = train(odd_split, settings=FAST_BOOSTING_PARAMS).save(
        spark, warehouse.model_path
    )
    loaded = FraudModel.load(spark, warehouse.model_path)
    assert_same_rows(
        collect_scores(loaded, odd_split.recent),
        collect_scores(new_model, odd_split.recent),
        tolerance=0,
    )


def test_single_class_trains_constant_model_and_empty_training_set_raises(
    spark, odd_split, warehouse
):
    non_fraud_split = TimeSplit(odd_split.rows.where("is_fraud = 0"), odd_split.cutoff)
    constant_model = train(non_fraud_split, settings=FAST_BOOSTING_PARAMS).save(
        spark, warehouse.model_path
    )
    assert (
        evaluation.build_training_report(constant_model, non_fraud_split)
        .first()
        .validation_auc
        is None
    )
    assert {
        row.importance
        for row in explain.compute_feature_importance(
            non_fraud_split.recent, constant_model
        ).collect()
    } == {0}
    with pytest.raises(ValueError, match="no labelled rows"):
        train(TimeSplit(odd_split.rows, None))


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_feature_contributions_reconstruct_score(spark, odd, trained, model, data):
    data_dir = get_data_dir("sf0.1") if data == "sample" else odd.folder
    explanations = (
        model_plans.model_row_explanations(spark, data_dir, trained[0].root)
        .toArrow()
        .to_pydict()
    )
    contributions = np.array(explanations["contributions"])
    log_odds = contributions.sum(axis=1) + explanations["base_log_odds"]
    assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(
        explanations["ai_fraud_score"], abs=1e-9
    )
    assert explanations["top_feature"] == [
        FEATURES[index] for index in contributions.argmax(axis=1)
    ]
    assert (
        contributions.any(axis=0).tolist()
        == (model.trees.featureImportances.toArray() > 0).tolist()
    )


def test_uninformative_features_have_low_importance(spark, trained):
    query_args = (spark, get_data_dir("sf0.1"), trained[0].root)
    ranked = (
        model_plans.model_global_explanation(*query_args)
        .orderBy("importance_rank")
        .collect()
    )
    assert sorted(row.feature for row in ranked) == sorted(FEATURES)
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert (
        sum(row.importance for row in ranked if row.feature in UNINFORMATIVE_FEATURES)
        < 0.25
    )

    auc_drop = {
        row.feature: row.auc_lost
        for row in model_plans.model_permutation_importance(*query_args).collect()
    }
    assert auc_drop[ranked[0].feature] > max(
        abs(auc_drop[name]) for name in UNINFORMATIVE_FEATURES
    )
    assert all(auc_drop[row.feature] == 0 for row in ranked if row.importance == 0)


def test_ablation_evaluates_both_feature_sets_on_same_holdout(spark, split):
    with_history, without_history = sorted(
        model_plans.behaviour_feature_ablation(spark, get_data_dir("sf0.1")).collect()
    )
    assert (with_history.features, without_history.features) == (21, 16)
    assert (
        with_history.holdout_rows
        == without_history.holdout_rows
        == split.recent.dropna(subset="is_fraud").count()
    )
    assert min(with_history.roc_auc, without_history.roc_auc) > 0.7


def test_backtest_splits_recent_rows_into_consecutive_windows(spark, odd, odd_split):
    counts_sql = """SELECT greatest(1, ceil((epoch_us(newest) - epoch_us(transaction_timestamp)) / 1296000e6)) AS number,
        count(*), count(is_fraud), sum(is_fraud)::BIGINT
    FROM (SELECT *, max(transaction_timestamp) OVER () AS newest FROM silver_history)
    WHERE transaction_timestamp NOTNULL GROUP BY number HAVING number <= 3 ORDER BY number"""
    expected = rows_of(run_sql(counts_sql, odd.folder))
    windows = (
        evaluation.run_backtest(odd_split, settings=FAST_BOOSTING_PARAMS)
        .orderBy("window_no")
        .collect()
    )
    assert [(row.test_rows, row.test_frauds) for row in windows] == [
        expected_row[2:] for expected_row in expected
    ]
    assert (
        windows[0].training_rows > windows[1].training_rows > windows[2].training_rows
    )


def test_backtest_meets_auc_threshold_in_every_window(spark):
    report_df = model_plans.model_rolling_backtest(spark, get_data_dir("sf0.1"))
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "timestamp",
        "bigint",
        "bigint",
        "bigint",
        "double",
    ]
    assert sorted(
        row.window_no for row in report_df.collect() if row.roc_auc >= 0.75
    ) == [1, 2, 3]


def test_input_drift_matches_sql_and_is_null_without_training_rows(spark, odd_split):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        model_plans.model_input_drift(spark, data_dir),
        model_sql.FEATURE_STABILITY,
        data_dir,
    )
    holdout_only_drift = measure_input_drift(
        TimeSplit(odd_split.rows, cutoff=-(10**9))
    ).collect()
    assert {(row.feature, row.stability_index) for row in holdout_only_drift} == {
        (name, None) for name in FEATURES
    }
