"""Split skewed keys into slices, each with a digest of the preceding history.

A digest consists of carry values and proxy rows. Proxy rows sort before the slice's data rows,
so they fall into the same window frames as the rows they represent. A non-skewed key is a single
slice with no digest. These internal columns are shared with the modules that build proxy rows:

    _key, _slice   the skewed key's ID and the slice index within it, from 0 to `_last_slice`
    _on_cut        whether the row's clock value (tick) equals its slice's start boundary
    _clock         the tick used to sort data and proxy rows
    _weight, _lag  the row's contribution to counts, and the lag it applies to (null for all lags)
    _stands_for    the number of preceding values a proxy row represents; null for data rows
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import bigint_literal, alias_columns
from tillwatch.operators.cuts import SplitPoints
from tillwatch.operators.history import order_statistics, stand_ins
from tillwatch.operators.history.measures import (
    CarryOverMeasure,
    CountUpTo,
    Entropy,
    Measures,
    LookbackMeasure,
    filter_by_type,
)
from tillwatch.operators.history.timeline import WindowFrames, Timeline
from tillwatch.sources.folders import stage


class SliceFrames(WindowFrames):
    """Window frames over the output of `shuffle_slices`."""

    def __init__(self, timeline: Timeline):
        slice_keys = [*timeline.keys, "_slice", "_task"]
        super().__init__(
            Timeline(
                slice_keys, ["_clock", *timeline.order], "_weight", timeline.visibility
            )
        )

    def own(self, column: str) -> Column:
        return F.when(F.isnull("_stands_for"), F.col(column))

    def weight(self, lag: int) -> Column:
        return F.when(F.coalesce("_lag", F.lit(lag)) == lag, F.col("_weight"))

    def carry(self, name: str) -> Column:
        return F.col(_carry_column_name(name))


class SliceDigests(NamedTuple):
    """The projected rows of the skewed keys, used to compute carry values, and the proxy rows for their slices."""

    heavy: DataFrame
    stand_ins: Sequence[DataFrame]

    @classmethod
    def make(
        cls,
        source_df: DataFrame,
        timeline: Timeline,
        measures: Measures,
        split_points: SplitPoints,
    ) -> SliceDigests:
        skewed_df = _select_skewed_rows(source_df, timeline, measures, split_points)
        return cls(
            skewed_df, _build_proxy_rows(skewed_df, timeline, measures, split_points)
        )


def shuffle_slices(
    df: DataFrame,
    source: DataFrame | SliceDigests,
    timeline: Timeline,
    measures: Measures,
    split_points: SplitPoints,
    tasks: int,
) -> DataFrame:
    """Co-locate each slice with its digest. `source` is either precomputed digests or the rows to build them from."""
    skewed_df, proxy_dfs = (
        source
        if isinstance(source, SliceDigests)
        else SliceDigests.make(source, timeline, measures, split_points)
    )
    # Rows sharing a boundary tick may span several slices, so they are counted only through proxy rows.
    weight = F.when(F.col("_on_cut"), 0).otherwise(timeline.row_weight)
    internal_columns = {
        "_clock": F.col(timeline.clock),
        "_weight": weight,
        "_stands_for": bigint_literal(None),
    }
    dfs = [
        _placed(split_points.attach(df), split_points)
        .withColumns(internal_columns)
        .drop("_cuts", "_on_cut")
    ]
    if proxy_dfs:
        dfs.append(
            _union_all(proxy_dfs).join(
                F.broadcast(split_points.table.drop("_cuts")), "_key"
            )
        )

    # Assign a key's slices to consecutive partitions; hashing them would put several in the same one.
    partition_id = F.pmod(
        F.hash(*timeline.keys).cast("long") + F.col("_slice"), tasks
    ).cast("int")
    return _with_carry_values(
        _union_all(dfs)
        .withColumn("_task", partition_id)
        .repartitionById(tasks, "_task"),
        skewed_df,
        measures,
    )


def _placed(df: DataFrame, split_points: SplitPoints) -> DataFrame:
    is_on_boundary = split_points.start_of("_slice").eqNullSafe(
        F.col(split_points.order[0])
    )
    return split_points.with_piece(df, "_slice").withColumn("_on_cut", is_on_boundary)


def _select_skewed_rows(
    source_df: DataFrame,
    timeline: Timeline,
    measures: Measures,
    split_points: SplitPoints,
) -> DataFrame:
    """Stage the required columns of the skewed keys' rows, so building digests avoids full table scans."""
    measure_columns = (
        measure.column for measure in measures.values() if measure.column
    )
    input_columns = dict.fromkeys(
        [*timeline.order, *timeline.version_columns, *measure_columns]
    )
    internal_columns = alias_columns(
        _last_slice=F.size("_cuts"), _weight=timeline.row_weight
    )
    return stage(
        _placed(split_points.attach(source_df, "inner"), split_points).select(
            "_key", "_slice", "_on_cut", *internal_columns, *input_columns
        )
    )


def _build_proxy_rows(
    skewed_df: DataFrame,
    timeline: Timeline,
    measures: Measures,
    split_points: SplitPoints,
) -> list[DataFrame]:
    proxy_dfs = order_statistics.build_value_proxies(
        skewed_df, timeline.order, measures, split_points.piece_rows
    )
    if lags := sorted(
        {measure.lag for measure in filter_by_type(measures, CountUpTo).values()}
    ):
        proxy_dfs.append(
            stand_ins.build_tick_proxies(skewed_df, timeline, split_points, lags)
        )
    if lookback_measures := list(filter_by_type(measures, LookbackMeasure).values()):
        proxy_dfs.append(
            stand_ins.build_lookback_proxies(
                skewed_df, timeline, split_points, lookback_measures
            )
        )
    return proxy_dfs


def _with_carry_values(
    df: DataFrame, skewed_df: DataFrame, measures: Measures
) -> DataFrame:
    """Add carry values by broadcast joining tables with at most one row per slice."""
    if carry_measures := filter_by_type(measures, CarryOverMeasure):
        slice_frames = WindowFrames(Timeline(["_key"], ["_slice"]))
        summaries = [
            measure.summary().alias(name) for name, measure in carry_measures.items()
        ]
        carry_columns = [
            measure.carry(F.col(name), slice_frames).alias(_carry_column_name(name))
            for name, measure in carry_measures.items()
        ]
        carry_df = (
            skewed_df.groupBy("_key", "_slice")
            .agg(*summaries)
            .select("_key", "_slice", *carry_columns)
        )
        df = df.join(F.broadcast(carry_df), ["_key", "_slice"], "left")
    for name, entropy in filter_by_type(measures, Entropy).items():
        df = df.join(
            F.broadcast(entropy.per_key(skewed_df, "_key", _carry_column_name(name))),
            "_key",
            "left",
        )
    return df


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
