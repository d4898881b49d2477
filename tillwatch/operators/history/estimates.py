"""Approximate running quantiles with rank error within 1%, cheaper than exact quantiles for skewed keys.

Quantiles of a long history barely change as it grows by 0.5%, so the history is split into epochs
of that relative size. Each epoch is sketched, and its rows share the quantiles of all earlier
sketches. A key of any size has at most a few thousand epochs. Epochs and sketches depend only on
row positions within the history, so the estimates are independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns
from tillwatch.kernels.order import quantiles_of_sketches
from tillwatch.operators.history import Past, PastQuantile, Timeline, with_measures
from tillwatch.operators.history.compute import measure_unsplit_keys
from tillwatch.operators.scan import scan_groups
from tillwatch.operators.skew import LookupTable
from tillwatch.schemas import REAL, fields
from tillwatch.sources.folders import stage

_EXACT_ROWS = 1_000
# The rank error is at most _GROWTH + 1 / _POINTS + 2 / _STRAND_ROWS, which is below 0.008.
_GROWTH = 0.005
_POINTS = 400
# A large epoch is first sketched in round-robin buckets of at most this many rows.
_STRAND_ROWS = 100_000


def estimate_past_quantiles(
    df: DataFrame, timeline: Timeline, column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Add the exact preceding row count (`past_rows`) and the named quantiles of `column` over those rows.

    `column` must be a non-null DOUBLE. Quantiles are exact for the first 1,000 rows of each key.
    """
    keys = timeline.keys
    row_index = F.col("past_rows")
    epoch = F.when(row_index < _EXACT_ROWS, -1).otherwise(
        F.floor(F.log(1 + _GROWTH, row_index / _EXACT_ROWS))
    )
    numbered_df = stage(
        with_measures(df, timeline, {"past_rows": Past("count", column)}).withColumn(
            "_epoch", epoch
        )
    )
    exact_measures = {
        name: PastQuantile(column, fraction) for name, fraction in quantiles.items()
    }
    exact_df = measure_unsplit_keys(
        numbered_df.filter(row_index < _EXACT_ROWS),
        Timeline(keys, ["past_rows"]),
        exact_measures,
    )

    long_histories_df = LookupTable(
        numbered_df.filter(row_index == _EXACT_ROWS).select(*keys), keys
    ).join(numbered_df, "left_semi")
    num_buckets = F.ceil(
        F.pow(1 + _GROWTH, "_epoch") * (_EXACT_ROWS * _GROWTH / _STRAND_ROWS)
    )
    bucket_aggs = alias_columns(
        _rows=F.count("*"), _points=_quantile_midpoints(F.collect_list(column))
    )
    epoch_aggs = alias_columns(
        _rows=F.sum("_rows"),
        _points=_quantile_midpoints(F.flatten(F.collect_list("_points"))),
    )
    sketches_df = long_histories_df.groupBy(
        *keys, "_epoch", row_index % num_buckets
    ).agg(*bucket_aggs)
    sketches_df = (
        sketches_df.groupBy(*keys, "_epoch").agg(*epoch_aggs).repartition(*keys)
    )

    kernel = partial(quantiles_of_sketches, quantiles=dict(quantiles))
    epoch_quantiles_df = scan_groups(
        sketches_df,
        keys,
        ["_epoch"],
        ["_rows", "_points"],
        kernel,
        fields(REAL, " ".join(quantiles)),
    )
    approx_df = LookupTable(
        epoch_quantiles_df.drop("_rows", "_points"), [*keys, "_epoch"]
    ).join(numbered_df.filter(row_index >= _EXACT_ROWS))
    return exact_df.unionByName(approx_df).drop("_epoch")


def _quantile_midpoints(values: Column) -> Column:
    """Return the middle value of each of `_POINTS` equal-frequency bins of `values`."""

    def select_midpoints(sorted_values: Column) -> Column:
        bin_indices = F.sequence(F.lit(0), F.lit(_POINTS - 1))
        return F.transform(
            bin_indices,
            lambda index: sorted_values[
                F.floor((index + 0.5) * F.size(sorted_values) / _POINTS)
            ],
        )

    # Pass the sorted array as a function argument so it is sorted once rather than once per bin.
    return F.transform(F.array(F.sort_array(values)), select_midpoints)[0]
