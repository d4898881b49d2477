"""Tests for the partitioning of the classifier's training data. All test data is synthetic."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows_of
from tillwatch.model import classifier
from tillwatch.model.classifier import BoostingParams, train
from tillwatch.model.dataset import FEATURES, TEXT_FEATURES, TimeSplit, is_validation
from tillwatch.sources.folders import checkpoint, stage

ROWS = 10_000
TRANSACTIONS = 9_000
FIT_PARTITIONS = 3


@pytest.fixture(scope="module")
def split(spark):
    """Build a dataset where fraud probability increases with amount and some transactions are duplicated."""

    def hash_bucket(salt: str, num_buckets: int):
        return F.pmod(F.hash("id", F.lit(salt)), num_buckets)

    columns = {
        name: (
            hash_bucket(name, 5).cast("string")
            if name in TEXT_FEATURES
            else hash_bucket(name, 100)
        )
        for name in FEATURES
    }
    columns |= {
        "transaction_id": F.col("id").cast("string"),
        "transaction_timestamp": F.timestamp_micros("id"),
    }
    columns["is_fraud"] = (
        hash_bucket("amount_clean", 100) + hash_bucket("chance", 100) > 140
    ).cast("long")
    df = (
        spark.range(ROWS)
        .withColumn("id", F.col("id") % TRANSACTIONS)
        .withColumns(columns)
    )
    return TimeSplit(stage(df), cutoff=ROWS)


def test_small_validation_set_uses_single_partition(split, monkeypatch):
    fit_inputs, original_fit = [], GBTClassifier.fit

    def spy_fit(estimator, examples_df):
        fit_inputs.append(examples_df)
        return original_fit(estimator, examples_df)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    train(split, settings=BoostingParams(most_trees=1, depth=1))
    train_df = fit_inputs[0].filter("NOT _held_back")
    validation_df = fit_inputs[0].filter("_held_back")
    assert (train_df.rdd.getNumPartitions(), validation_df.rdd.getNumPartitions()) == (
        FIT_PARTITIONS,
        1,
    )
    for subset_df, predicate in (
        (train_df, ~is_validation()),
        (validation_df, is_validation()),
    ):
        expected_df = split.training.filter(predicate).agg(
            F.count_distinct("transaction_id"), F.sum(split.class_weight)
        )
        assert_same_rows(
            rows_of(subset_df.agg(F.count_if(F.col("_weight") > 0), F.sum("_weight"))),
            rows_of(expected_df),
        )


def test_separate_validation_partitions_do_not_change_model(split, monkeypatch):
    def build_colocated_examples(split, preprocessor):
        group_columns = ["transaction_id", "is_fraud", *FEATURES, "_held_back"]
        df = split.training.withColumns(
            {"_weight": split.class_weight, "_held_back": is_validation()}
        )
        placeholder_df = df.sparkSession.sql(
            "SELECT 0L AS is_fraud, 0D AS _weight, false AS _held_back"
        )
        df = df.unionByName(placeholder_df, allowMissingColumns=True).repartition(
            FIT_PARTITIONS, "transaction_id"
        )
        df = (
            df.groupBy(group_columns)
            .agg(F.sum("_weight").alias("_weight"))
            .sortWithinPartitions(group_columns)
        )
        return checkpoint(preprocessor.transform(df))

    params = BoostingParams(most_trees=20, depth=2, least_progress=0.005)
    separate_model = train(split, settings=params)
    monkeypatch.setattr(classifier, "_examples", build_colocated_examples)
    colocated_model = train(split, settings=params)
    assert (
        1
        < separate_model.trees.getNumTrees
        == colocated_model.trees.getNumTrees
        < params.most_trees
    )
    score_dfs = (
        model.score(split.rows).select("transaction_id", "ai_fraud_score")
        for model in (separate_model, colocated_model)
    )
    assert_same_rows(*map(rows_of, score_dfs), tolerance=1e-12)
