"""Isolation forest (Liu, Ting and Zhou, 2008): one pass draws the samples, another scores the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.kernels.isolation import (
    expected_path_length,
    build_tree,
    mean_path_length,
)

_TREE_SCHEMA = "tree int, feature array<bigint>, threshold array<double>, path_length array<double>"
# Extra candidate rows per tree on top of twice the sample size, making an undersized sample extremely unlikely.
_OVERSAMPLE_ROWS = 256


def isolation_score(
    df: DataFrame,
    features: Sequence[str],
    id_columns: Sequence[str],
    total_rows: int,
    trees: int = 200,
    sample_size: int = 256,
    seed: int = 42,
) -> Column:
    """Fit an isolation forest and return an anomaly score from 0 to 1, where higher is more anomalous.

    `id_columns` uniquely identify each row. Sampling uses only these columns, so the forest is
    independent of the input partitioning. Missing and infinite feature values are treated as 0.
    """
    sample_size = min(sample_size, total_rows)
    if sample_size < 2:
        return F.lit(0.5)
    feature_names = list(features)
    max_depth = (sample_size - 1).bit_length()
    finite_features = [
        F.when(F.abs(name) < math.inf, F.col(name)).otherwise(0.0).alias(name)
        for name in feature_names
    ]
    features_df = df.select(
        F.xxhash64(*id_columns, F.lit(seed)).alias("_identity"), *finite_features
    )
    candidates_df = _sample_rows_per_tree(
        features_df, total_rows, trees, 2 * sample_size + _OVERSAMPLE_ROWS
    )

    def fit_tree(candidates_pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(candidates_pdf["tree"].iat[0])
        sample_indices = np.argsort(candidates_pdf["_draw"].to_numpy())[:sample_size]
        tree = build_tree(
            candidates_pdf[feature_names].to_numpy()[sample_indices],
            max_depth,
            np.random.default_rng([seed, tree_id]),
        )
        return pd.DataFrame([{"tree": tree_id, **tree}])

    sc = df.sparkSession.sparkContext
    grouped_by_tree = candidates_df.repartition(
        min(trees, sc.defaultParallelism), "tree"
    ).groupBy("tree")
    broadcast_forest = sc.broadcast(
        grouped_by_tree.applyInPandas(fit_tree, _TREE_SCHEMA)
        .toArrow()
        .sort_by("tree")
        .to_pandas()
    )
    expected_length = expected_path_length(sample_size)

    @F.pandas_udf("double")
    def score(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(
            np.exp2(
                -mean_path_length(broadcast_forest.value, batch.to_numpy())
                / expected_length
            )
        )

    return score(F.struct(*finite_features))


def _sample_rows_per_tree(
    features_df: DataFrame, total_rows: int, trees: int, rows_per_tree: int
) -> DataFrame:
    """Sample approximately `rows_per_tree` rows for each `tree`, with `_draw` as a random sort key.

    Trees sample from a shared uniform pool, so only the pool is exploded per tree, not the full table.
    """
    pool_size = min(total_rows, trees * rows_per_tree)
    return (
        features_df.where(_deterministic_uniform("_identity") < pool_size / total_rows)
        .withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(trees))))
        .withColumn("_draw", _deterministic_uniform("_identity", "tree"))
        .where(F.col("_draw") < rows_per_tree / pool_size)
    )


def _deterministic_uniform(*columns: str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across executors and task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
