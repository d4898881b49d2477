"""Model explainability: per-row Shapley values and feature importance based on their mean magnitude."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import aggregate_report_rows
from tillwatch.kernels.shapley import PathStep, compute_shapley_values, tabulate_leaf
from tillwatch.model.classifier import FraudModel


def with_contributions(df: DataFrame, model: FraudModel) -> DataFrame:
    """Score rows with a saved model and attribute each row's fraud log-odds to its features.

    `base_log_odds` plus the sum of `contributions` (in `model.features` order) equals the log-odds
    of `ai_fraud_score`. `top_feature` is the feature with the largest contribution toward fraud.
    """
    leaves = [
        tabulate_leaf(*leaf)
        for tree in _read_trees(df.sparkSession, model)
        for leaf in tree
    ]
    num_features = len(model.features)

    @F.arrow_udf("array<double>")
    def compute_contributions(vectors: pa.Array) -> pa.Array:
        values = compute_shapley_values(
            leaves, vectors.flatten().to_numpy().reshape(-1, num_features)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * num_features, values.ravel()
        )

    scored_df = model.score(df, with_vector=True)
    base_log_odds = F.lit(float(sum(leaf.expected for leaf in leaves)))
    explained_df = scored_df.withColumns(
        {
            "base_log_odds": base_log_odds,
            "contributions": compute_contributions("feature_vector"),
        }
    )
    top_position = F.array_position("contributions", F.array_max("contributions")).cast(
        "int"
    )
    return explained_df.drop("feature_vector").withColumn(
        "top_feature", F.element_at(F.lit(model.features), top_position)
    )


def compute_feature_importance(df: DataFrame, model: FraudModel) -> DataFrame:
    """Compute and rank each feature's share of the total absolute contributions."""
    report_rows = [
        {"feature": F.lit(name), "size": F.sum(F.abs(F.get("contributions", index)))}
        for index, name in enumerate(model.features)
    ]
    importance = F.zeroifnull(
        F.try_divide("size", F.sum("size").over(Window.partitionBy()))
    )
    importance_df = aggregate_report_rows(
        with_contributions(df, model), report_rows
    ).select("feature", importance.alias("importance"))
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return importance_df.withColumn("importance_rank", rank.cast("long"))


def log_odds_by_tree(spark: SparkSession, model: FraudModel) -> Column:
    """Return a saved model's per-tree log-odds contributions, using `leaves` from `model.with_leaves`."""
    leaf_values_json = json.dumps(
        [[log_odds for _, log_odds in tree] for tree in _read_trees(spark, model)]
    )
    leaf_values = F.from_json(F.lit(leaf_values_json), "array<array<double>>")
    return F.transform(
        "leaves", lambda leaf_index, tree_index: leaf_values[tree_index][leaf_index]
    )


def _read_trees(spark: SparkSession, model: FraudModel) -> list[list[tuple]]:
    """Read each leaf's decision path and log-odds from the saved trees, left to right.

    The boosting parameters bound the number of nodes collected to the driver.
    """
    if model.folder is None:
        raise ValueError("store the model before explaining it")
    nodes_df = spark.read.parquet(
        f"{model.folder}/stages/*_{model.trees.uid}/data"
    ).selectExpr("treeID", "nodeData.*")
    nodes_by_id = {(node.treeID, node.id): node for node in nodes_df.collect()}
    # The weighted predictions of Spark's boosted trees sum to half the log-odds, hence the factor of 2.
    return [
        [
            (path, 2 * weight * prediction)
            for path, prediction in _iter_leaf_paths(
                nodes_by_id, nodes_by_id[tree_id, 0], ()
            )
        ]
        for tree_id, weight in enumerate(model.trees.treeWeights)
    ]


def _iter_leaf_paths(
    nodes: Mapping[tuple[int, int], Row], node: Row, path: tuple[PathStep, ...]
) -> Iterator[tuple]:
    if node.leftChild < 0:
        yield path, node.prediction
        return
    split = node.split
    rule = (
        split.leftCategoriesOrThreshold[0]
        if split.numCategories < 0
        else tuple(split.leftCategoriesOrThreshold)
    )
    left = nodes[node.treeID, node.leftChild]
    right = nodes[node.treeID, node.rightChild]
    total_weight = left.impurityStats[0] + right.impurityStats[0]
    for child in (left, right):
        step = PathStep(
            split.featureIndex,
            rule,
            child is left,
            child.impurityStats[0] / total_weight,
        )
        yield from _iter_leaf_paths(nodes, child, (*path, step))
