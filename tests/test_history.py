"""Compare history measures with brute-force references, with and without splitting skewed keys into slices."""

import math
import random
import statistics
from collections import Counter
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import TINY_TASK_ROWS, assert_same_rows, get_physical_plan, rows_of
from tillwatch.operators.cuts import SplitPoints
from tillwatch.operators.history import (
    CountUpTo,
    Entropy,
    Past,
    PastMean,
    PastQuantile,
    PastRank,
    PastSpread,
    PastStddev,
    Previous,
    RecentMean,
    Timeline,
    Total,
    Visibility,
    with_measures,
)
from tillwatch.operators.history.estimates import estimate_past_quantiles
from tillwatch.operators.history.slices import shuffle_slices


class Event(NamedTuple):
    owner: str | None
    clock: int
    id: int
    value: float
    kind: str | None = None
    version: int = 0


SCHEMA = (
    "owner string, clock bigint, id bigint, value double, kind string, version bigint"
)
WINDOW_SPEC_KEYS = Timeline(["owner"], ["clock", "id"])
LAG = 40_000_000
LOOKBACK_ROWS = TINY_TASK_ROWS + 4

LOOKBACK_MEASURES = {
    "last_kind": Previous("kind"),
    "recent_mean": RecentMean("value", LOOKBACK_ROWS),
    "until_now": CountUpTo(),
    "until_then": CountUpTo(LAG),
}
MEASURES = LOOKBACK_MEASURES | {
    "position": Past("count", "id"),
    "past_sum": Past("sum", "id"),
    "past_mean": PastMean("value"),
    "past_std": PastStddev("value"),
    "past_min": Past("min", "value"),
    "past_max": Past("max", "clock"),
    "size": Total("count", "id"),
    "greatest_kind": Total("max", "kind"),
    "entropy": Entropy("kind"),
    "q1": PastQuantile("value", 0.25),
    "q3": PastQuantile("value", 0.75),
    "spread": PastSpread("value"),
    "rank": PastRank("value"),
}


def generate_histories(copies: int = 3) -> list[Event]:
    """Generate long histories with edge-case distributions, tied timestamps and duplicates, plus a few short ones."""
    rng = random.Random(7)
    value_generators = {
        "noisy": lambda step: round(rng.lognormvariate(3, 1), 2),
        "rising": float,
        "falling": lambda step: float(-step),
        "widening": lambda step: float(step if step % 2 else -step),
        "steady": lambda step: 1e6 + rng.choice([0, 0.25]),
        None: lambda step: float(rng.randrange(3)),
    }
    rows = []
    for owner, generate_value in value_generators.items():
        timestamp = -200_000_000
        for step in range(rng.randrange(150, 260)):
            timestamp += (
                0
                if 60 < step < 120 and owner == "rising"
                else rng.choice([0, 1, 999, LAG // 4, LAG])
            )
            kind = rng.choice(["a", "b", "c", None])
            rows.append(
                Event(
                    owner,
                    timestamp,
                    len(rows),
                    generate_value(step),
                    kind,
                    rng.randrange(-4, 5),
                )
            )
    rows += [Event("noisy", 5, -1, 12.5, "a", 2)] * copies
    rows += [Event("constant", step, step, 19.99) for step in range(4 * TINY_TASK_ROWS)]
    rows += [
        Event(f"short{size}", step, step, rng.random(), "a")
        for size in range(5)
        for step in range(size)
    ]
    rng.shuffle(rows)
    return rows


def in_order(rows: list[Event]) -> list[list[Event]]:
    owners = {row.owner for row in rows}
    return [
        sorted((row for row in rows if row.owner == owner), key=lambda row: row[1:3])
        for owner in owners
    ]


def expected_lookback_values(
    row: Event, preceding_rows: list[Event], visible_rows: list[Event]
) -> tuple:
    return (
        preceding_rows[-1].kind if preceding_rows else None,
        (
            statistics.fmean(prior.value for prior in preceding_rows[-LOOKBACK_ROWS:])
            if preceding_rows
            else None
        ),
        sum(other.clock <= row.clock for other in visible_rows),
        sum(other.clock <= row.clock - LAG for other in visible_rows),
    )


def brute_force_measures(rows: list[Event]) -> list[tuple]:
    expected = []
    for history in in_order(rows):
        counts = Counter(row.kind for row in history if row.kind)
        entropy = -math.fsum(
            count / counts.total() * math.log2(count / counts.total())
            for count in counts.values()
        )
        abs_deviations = []
        for position, row in enumerate(history):
            past_values = [prior.value for prior in history[:position]]
            measure_values = (
                position,
                sum(prior.id for prior in history[:position]) if past_values else None,
                statistics.fmean(past_values) if past_values else None,
                statistics.stdev(past_values) if position > 1 else None,
                min(past_values, default=None),
                history[position - 1].clock if past_values else None,
                len(history),
                max(counts, default=None),
                entropy,
                float(np.quantile(past_values, 0.25)) if past_values else None,
                float(np.quantile(past_values, 0.75)) if past_values else None,
                statistics.median(abs_deviations) if abs_deviations else None,
                sum(value <= row.value for value in past_values),
            )
            expected.append(
                row
                + expected_lookback_values(row, history[:position], history)
                + measure_values
            )
            if past_values:
                abs_deviations.append(abs(row.value - statistics.median(past_values)))
    return expected


@pytest.mark.parametrize("copies", [3, 5 * TINY_TASK_ROWS])
def test_measures_match_brute_force(spark, task_size, copies):
    rows = generate_histories(copies)
    result_df = with_measures(
        spark.createDataFrame(rows, SCHEMA), WINDOW_SPEC_KEYS, MEASURES
    )
    assert_same_rows(
        rows_of(result_df.select(*Event._fields, *MEASURES)), brute_force_measures(rows)
    )


@pytest.mark.parametrize("copies, oldest", [(3, None), (5 * TINY_TASK_ROWS, "oldest")])
def test_measures_only_include_visible_versions(spark, task_size, copies, oldest):
    def is_visible(row: Event, other: Event) -> bool:
        return other.version <= max(row.version, 0) and (
            not oldest or other.version >= min(row.version - 2, 0)
        )

    rows, expected = generate_histories(copies), []
    for history in in_order(rows):
        for i, row in enumerate(history):
            preceding, visible = (
                [other for other in frame if is_visible(row, other)]
                for frame in (history[:i], history)
            )
            expected.append(row + expected_lookback_values(row, preceding, visible))
    version_bounds = (
        "least(version - 2, 0) AS oldest",
        "greatest(version, 0) AS newest",
    )
    timeline = replace(
        WINDOW_SPEC_KEYS, visibility=Visibility("version", oldest, "newest")
    )
    result_df = with_measures(
        spark.createDataFrame(rows, SCHEMA).selectExpr("*", *version_bounds),
        timeline,
        LOOKBACK_MEASURES,
    )
    assert_same_rows(
        rows_of(result_df.select(*Event._fields, *LOOKBACK_MEASURES)), expected
    )


def test_stddev_of_constant_values_is_exactly_zero(spark, task_size):
    df = spark.createDataFrame(generate_histories(), SCHEMA).filter(
        "owner = 'constant'"
    )
    result_df = with_measures(df, WINDOW_SPEC_KEYS, {"deviation": PastStddev("value")})
    assert {row.deviation for row in result_df.collect()} == {None, 0.0}


def test_empty_input_returns_no_rows(spark):
    assert (
        with_measures(
            spark.createDataFrame([], SCHEMA), WINDOW_SPEC_KEYS, MEASURES
        ).count()
        == 0
    )


def test_unskewed_keys_require_one_shuffle(spark):
    plan = get_physical_plan(
        with_measures(
            spark.createDataFrame(generate_histories(), SCHEMA),
            WINDOW_SPEC_KEYS,
            MEASURES,
        )
    )
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 2


@pytest.mark.usefixtures("split_heavy_keys")
def test_skewed_key_rows_are_shuffled_once(spark):
    df = spark.createDataFrame(generate_histories(), SCHEMA).withColumnRenamed(
        "version", "passenger"
    )
    plan_nodes = get_physical_plan(
        with_measures(df, WINDOW_SPEC_KEYS, MEASURES), "formatted"
    ).split("\n\n")[1:]
    assert sum(") Exchange" in node and "passenger" in node for node in plan_nodes) == 1


def test_slice_size_including_digest_is_bounded_after_burst(spark):
    rows_per_slice = 500
    timestamp = F.when(F.col("id") < 19_000, F.col("id")).otherwise(F.col("id") * LAG)
    df = spark.range(20_000).withColumns(
        {"owner": F.lit("one"), "clock": timestamp, "value": F.sin("id")}
    )
    measures = {
        "count": CountUpTo(LAG),
        "median": PastQuantile("value", 0.5),
        "previous": Previous("value"),
    }
    split_points = SplitPoints.find(
        df, WINDOW_SPEC_KEYS.keys, WINDOW_SPEC_KEYS.order, rows_per_slice, [LAG]
    )
    sizes_df = (
        shuffle_slices(df, df, WINDOW_SPEC_KEYS, measures, split_points, tasks=8)
        .groupBy("_slice")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 8 * rows_per_slice


def test_approximate_quantiles_meet_rank_error_bound_and_are_independent_of_task_size(
    spark, request
):
    rows = generate_histories(copies=1) + [
        Event("long", step, step, step % 977 + step / 10) for step in range(6_000)
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    quantiles = {"low": 0.25, "high": 0.75}
    estimates = estimate_past_quantiles(
        df, WINDOW_SPEC_KEYS, "value", quantiles
    ).collect()
    request.getfixturevalue("split_heavy_keys")
    assert set(
        estimate_past_quantiles(
            df.repartition(5), WINDOW_SPEC_KEYS, "value", quantiles
        ).collect()
    ) == set(estimates)
    estimates_by_key = {(row.owner, row.id): row for row in estimates}
    assert len(estimates_by_key) == len(rows)
    for history in in_order(rows):
        values = np.array([row.value for row in history])
        for past_count, row in enumerate(history):
            estimate = estimates_by_key[row.owner, row.id]
            assert estimate.past_rows == past_count
            assert (estimate.low is None) == (past_count == 0)
            for name, quantile in quantiles.items() if past_count else ():
                assert (values[:past_count] < estimate[name]).sum() <= (
                    quantile + 0.01
                ) * past_count + 1
                assert (values[:past_count] <= estimate[name]).sum() >= (
                    quantile - 0.01
                ) * past_count - 1
