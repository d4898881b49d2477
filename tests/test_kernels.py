"""Compare the NumPy kernels with pure Python references. These tests do not use Spark."""

import itertools
import math
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwatch.kernels.groups import apply_to_groups
from tillwatch.kernels.poisson import upper_tail
from tillwatch.kernels.shapley import PathStep, compute_shapley_values, tabulate_leaf
from tillwatch.kernels.wavelet import code_at, weight_at_most

deterministic_settings = settings(derandomize=True, database=None, deadline=None)


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 16), st.integers(0, 3)), min_size=1, max_size=30),
    st.data(),
)
def test_wavelet_range_count_and_select_match_brute_force(entries, data):
    codes, weights = np.array(entries).T
    start = data.draw(st.integers(0, len(entries)))
    end = data.draw(st.integers(start, len(entries)))
    max_code = data.draw(st.sampled_from(codes.tolist()))
    sorted_codes = np.sort(np.repeat(codes[start:end], weights[start:end]))
    bounds = np.array([[start], [end]])
    assert (
        weight_at_most(codes, weights, bounds, np.array([max_code]))
        == (sorted_codes <= max_code).sum()
    )
    selected = code_at(
        codes,
        weights,
        bounds.repeat(sorted_codes.size, axis=1),
        np.arange(sorted_codes.size),
    )
    assert selected.tolist() == sorted_codes.tolist()


@deterministic_settings
@given(st.lists(st.integers(1, 9), min_size=1, max_size=6), st.integers(1, 8))
def test_groups_are_preserved_across_batch_boundaries(sizes, batch_size):
    keys = [key for key, size in zip([None, *"abcde"], sizes) for _ in range(size)]
    batches = pa.table({"key": pa.array(keys, pa.string())}).to_batches(batch_size)
    results = apply_to_groups(
        ["key"],
        lambda table, starts: {"size": np.bincount(starts)[starts]},
        ["size"],
        batches,
    )
    assert [row["size"] for batch in results for row in batch.to_pylist()] == np.repeat(
        sizes, sizes
    ).tolist()


def reference_poisson_tail(count: int, mean: float) -> float:
    with localcontext() as context:
        context.prec = 50
        term, total = (-Decimal(mean)).exp(), Decimal(0)
        for k in range(1, int(max(count, mean) + 12 * math.sqrt(mean) + 60)):
            term *= Decimal(mean) / k
            total += term if k >= count else 0
        return float(total)


@pytest.mark.parametrize("count", [1, 2, 3, 7, 20, 21, 100, 2_500, 40_000])
def test_poisson_tail_is_within_relative_tolerance(count):
    means = [
        0.01,
        1.0,
        45.0,
        *(count * factor for factor in (0.3, 0.9, 0.999, 1, 1.001, 1.1, 2)),
    ]
    actual = upper_tail(np.full(len(means), count), np.array(means))
    assert actual.tolist() == pytest.approx(
        [reference_poisson_tail(count, mean) for mean in means], rel=1e-9, abs=1e-300
    )


def test_shapley_values_match_their_definition():
    path = [
        PathStep(0, 1, True, 0.6),
        PathStep(2, (0, 2), False, 0.3),
        PathStep(0, 0, False, 0.5),
        PathStep(1, 1, True, 0.9),
    ]
    points = np.array(list(itertools.product([0.0, 1.0, 2.0], repeat=4)))

    def expectation(point, coalition):
        def branch_probability(step):
            value, rule = point[step.feature], step.left_when
            goes_left = value in rule if isinstance(rule, tuple) else value <= rule
            return (
                float(goes_left == step.goes_left)
                if step.feature in coalition
                else step.share
            )

        return 2.5 * math.prod(map(branch_probability, path))

    expected = np.zeros(points.shape)
    permutations = list(itertools.permutations(range(4)))
    for (row, point), permutation in itertools.product(enumerate(points), permutations):
        for i, feature in enumerate(permutation):
            expected[row, feature] += expectation(
                point, permutation[: i + 1]
            ) - expectation(point, permutation[:i])
    assert compute_shapley_values([tabulate_leaf(path, 2.5)], points) == pytest.approx(
        expected / len(permutations)
    )
