"""Compare the distributed operators with NumPy and brute-force references."""

import itertools
import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import TINY_TASK_ROWS, assert_same_rows, get_physical_plan, rows_of
from tillwatch.operators.cuts import SplitPoints
from tillwatch.operators.graph import SharedLinks
from tillwatch.operators.isolation_forest import isolation_score
from tillwatch.operators.mahalanobis import fit_distance
from tillwatch.operators.quantiles import compute_exact_quantiles
from tillwatch.operators.ranking import compute_binary_metrics
from tillwatch.operators.skew import MAX_PIECES, LookupTable, get_rows_per_slice


@pytest.mark.parametrize("total_rows", [10**8, 10**10, 10**12, 10**14])
def test_slice_size_scales_to_bound_slice_count_and_its_square(spark, total_rows):
    num_slices = total_rows / get_rows_per_slice(spark, total_rows)
    assert num_slices <= MAX_PIECES and num_slices**2 < total_rows / 10


def test_plan_size_is_bounded_with_max_split_points(spark):
    df = spark.range(1_000).withColumn("owner", F.lit(0))
    split_points = replace(
        SplitPoints.find(df, ["owner"], ["id"], 100), largest_key=100 * MAX_PIECES
    )
    third_slice_df = (
        split_points.with_piece(split_points.attach(df), "piece")
        .filter("piece = 2")
        .select("id")
    )
    assert len(get_physical_plan(third_slice_df)) < 20_000
    assert sorted(rows_of(third_slice_df)) == [(i,) for i in range(200, 300)]


def test_split_points_balance_skewed_key_with_tied_timestamps(spark):
    owner = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    df = spark.range(90_000).withColumns(
        {"owner": owner, "clock": F.greatest("id", F.lit(45_000))}
    )
    split_points = SplitPoints.find(df, ["owner"], ["clock", "id"], 2_000)
    sizes = rows_of(
        split_points.with_piece(split_points.attach(df), "piece")
        .groupBy("owner", "piece")
        .count()
    )
    assert max(size for _, _, size in sizes) < 3 * 2_000
    assert {slice_id for owner, slice_id, _ in sizes if owner >= 0} == {0}
    assert (split_points.largest_key, split_points.largest_tie) == (
        pytest.approx(30_000, rel=0.2),
        2_000,
    )
    assert SplitPoints.find(
        df, ["owner"], ["clock"], 2_000
    ).largest_tie == pytest.approx(15_000, rel=0.3)
    assert SplitPoints.find(df, ["owner"], ["clock"], 60_000) is None


@pytest.mark.usefixtures("split_heavy_keys")
@pytest.mark.parametrize(
    "entries, text_length, is_salted", [(20, 1, False), (20, 500, True), (400, 1, True)]
)
def test_lookup_join_broadcasts_small_tables_and_salts_large_ones(
    spark, entries, text_length, is_salted
):
    values = {key: f"{key}".ljust(text_length) for key in [None, *range(entries)]}
    keys = [3] * 10 * TINY_TASK_ROWS + [None] * 3 * TINY_TASK_ROWS + list(range(-5, 30))
    lookup = LookupTable(
        spark.createDataFrame(values.items(), "key int, value string"), ["key"]
    )
    joined_df = lookup.join(spark.createDataFrame([(key,) for key in keys], "key int"))
    assert ("_salt" in get_physical_plan(joined_df)) == is_salted
    assert_same_rows(rows_of(joined_df), [(key, values.get(key)) for key in keys])


@pytest.mark.usefixtures("split_heavy_keys")
def test_long_strings_prevent_broadcast_despite_low_row_count(spark):
    addresses_df = spark.range(2).select(
        F.repeat(F.col("id").cast("string"), 5_000).alias("address")
    )
    assert not LookupTable(addresses_df, ["address"], most_rows=2).is_small
    assert LookupTable(spark.range(2), ["id"], most_rows=2).is_small


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(3)
    percentiles = (0, 1, 25, 50, 80, 99, 100)
    columns = {
        "wide": rng.choice([-1, 1], 3_001) * np.exp(rng.uniform(-700, 700, 3_001)),
        "crowded": 1
        + rng.integers(0, 2_000, 3_001) * np.finfo(float).eps
        + (rng.random(3_001) < 0.01) / 100,
        "tied": rng.choice([0.0, -0.0, 0.1, 0.7], 3_001),
    }
    df = spark.createDataFrame(
        np.column_stack(list(columns.values())).tolist() + [[None] * 3], list(columns)
    )
    df = df.withColumn("unknown", F.lit(None).cast("double"))
    actual = compute_exact_quantiles(df, dict.fromkeys(df.columns, percentiles))
    for (name, values), percentile in itertools.product(columns.items(), percentiles):
        assert actual[name, percentile] == np.sort(values)[30 * percentile]
    assert actual["unknown", 50] is None


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,)], "value double")
    assert compute_exact_quantiles(df, {"value": [25, 99]}) == {
        ("value", 25): 1.5,
        ("value", 99): pytest.approx(9.84),
    }


def compute_distances(spark, points: np.ndarray) -> list[float]:
    df = spark.createDataFrame(points.tolist())
    return [row[0] for row in df.select(fit_distance(df, df.columns).column).collect()]


def test_mahalanobis_distance_is_scale_invariant_and_ignores_degenerate_dimensions(
    spark,
):
    points = np.random.default_rng(5).normal(size=(200, 2)) @ [[1, 0.8], [0, 0.5]]
    centred = points - points.mean(axis=0)
    expected = pytest.approx(
        np.sqrt((centred @ np.linalg.inv(np.cov(points.T)) * centred).sum(axis=1))
    )
    assert compute_distances(spark, points) == expected
    assert compute_distances(spark, points * [1e200, 1e-9]) == expected
    assert (
        compute_distances(
            spark, np.column_stack([points, points.sum(axis=1), np.full(200, 0.1)])
        )
        == expected
    )
    assert compute_distances(spark, points[:1]) == [0]


def test_ranking_metrics_match_pairwise_reference(spark, task_size):
    rng = random.Random(2)
    rows = [
        (round(rng.random(), 2), rng.choice([0, 0, 1, None])) for _ in range(300)
    ] + [(0.0, 1), (1.0, 0)]
    positives, negatives = (
        [score for score, label in rows if label == target] for target in (1, 0)
    )
    metrics = compute_binary_metrics(
        spark.createDataFrame(rows, "score double, label bigint"), "score", "label"
    ).first()
    precisions = [
        sum(x >= cutoff for x in positives)
        / sum(x >= cutoff for x in positives + negatives)
        for cutoff in positives
    ]
    assert metrics.roc_auc == pytest.approx(
        np.mean(
            [(pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives]
        )
    )
    assert metrics.average_precision == pytest.approx(np.mean(precisions))
    assert metrics.log_loss == pytest.approx(
        -np.log(np.maximum(positives + [1 - neg for neg in negatives], 1e-15)).mean()
    )
    assert (metrics.true_positives, metrics.false_positives) == tuple(
        sum(s > 0.5 for s in scores) for scores in (positives, negatives)
    )


def test_isolation_forest_detects_outliers_regardless_of_partitioning(spark):
    cluster = np.random.default_rng(1).normal(size=(1_000, 2)).tolist()
    points = [*cluster, [40.0, -40.0], [None, math.inf], [math.nan, 0.0], [0.0, 0.0]]
    points_df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)], "id int, x double, y double"
    )

    def compute_scores(df):
        score = isolation_score(df, ["x", "y"], ["id"], len(points))
        return [value for _, value in sorted(rows_of(df.select("id", score)))]

    actual = compute_scores(points_df)
    assert actual == compute_scores(points_df.repartition(3))
    assert np.argmax(actual) == len(cluster) and actual[len(cluster)] > 0.7
    assert 0 < min(actual) < np.median(actual) < 0.5
    assert actual[-3] == actual[-2] == actual[-1]


def test_isolation_forest_gives_identical_rows_a_neutral_score(spark):
    df = spark.range(300).withColumn("x", F.lit(1.0))
    scores = {
        row[0]
        for row in df.select(isolation_score(df, ["x"], ["id"], 300, trees=7)).collect()
    }
    assert scores == {0.5}


def test_connected_components_and_distances_match_edge_relaxation(spark, task_size):
    rng = random.Random(4)
    edges = [
        (f"m{rng.randrange(150)}", f"l{rng.randrange(170)}") for _ in range(130)
    ] * 2
    edges += [(f"crowd{n}", "gateway") for n in range(60)] + [
        ("crowd0", f"l{n}") for n in range(40)
    ]
    sources = ["m1", "m20", "crowd7", "crowd30", "stranger"]
    neighbours = {
        (src, dst)
        for src, src_link in edges
        for dst, dst_link in edges
        if src_link == dst_link and src != dst
    }
    labels = {src: src for src, _ in neighbours}
    nearest = {source: (0, source) for source in sources}
    for _, (src, dst) in itertools.product(range(30), neighbours):
        labels[dst] = min(labels[src], labels[dst])
        if src in nearest:
            nearest[dst] = min(
                nearest.get(dst, (math.inf,)), (nearest[src][0] + 1, nearest[src][1])
            )

    graph = SharedLinks(spark.createDataFrame(edges, "member string, link string"))
    components = (
        graph.with_components.groupBy("component")
        .agg(F.collect_set("member"))
        .collect()
    )
    assert {
        member: min(members) for _, members in components for member in members
    } == labels
    nearest_df = graph.nearest_sources(
        spark.createDataFrame([(source,) for source in sources], "member string")
    )
    assert_same_rows(
        rows_of(nearest_df),
        [(member, *hops_and_source) for member, hops_and_source in nearest.items()],
    )
