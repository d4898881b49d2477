"""Add history measures and their derived statistics to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillwatch.kernels.versions import measure_visible
from tillwatch.operators.cuts import SplitPoints
from tillwatch.operators.history.measures import (
    CountUpTo,
    Measure,
    Measures,
    OrderStatistic,
    Previous,
    RecentMean,
    WindowMeasure,
    filter_by_type,
)
from tillwatch.operators.history.order_statistics import with_order_statistics
from tillwatch.operators.history.slices import SliceDigests, SliceFrames, shuffle_slices
from tillwatch.operators.history.timeline import WindowFrames, Timeline
from tillwatch.operators.scan import scan_groups
from tillwatch.operators.skew import (
    repartition_by_keys,
    get_rows_per_slice,
    get_task_count,
    get_rows_per_task,
)
from tillwatch.schemas import REAL, WHOLE
from tillwatch.sources.folders import stage

_SMALL_TASKS_PER_TASK = 3


class Statistic(NamedTuple):
    """Named output columns that `formula` derives from one input column per measure."""

    measures: Sequence[Measure]
    formula: Callable[..., dict[str, Column]]


def uses(*measures: Measure) -> Callable[[Callable[..., dict[str, Column]]], Statistic]:
    """Return a decorator that builds a `Statistic` from a function taking these measures as arguments."""
    return partial(Statistic, measures)


def with_statistics(
    df: DataFrame,
    timeline: Timeline,
    statistics: Sequence[Statistic],
    source: DataFrame | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Add each statistic's output columns. Shared measures are computed only once."""
    return prepare_statistics(
        df if source is None else source, timeline, statistics, most_rows
    )(df)


def prepare_statistics(
    source: DataFrame,
    timeline: Timeline,
    statistics: Sequence[Statistic],
    most_rows: int | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Eagerly detect and summarize skewed keys in `source`, and return a transform that adds the statistics.

    This lets several timelines be prepared concurrently, even though their transforms are applied sequentially.
    """
    unique_measures = dict.fromkeys(
        measure for statistic in statistics for measure in statistic.measures
    )
    column_names = {
        measure: f"_measure_{index}" for index, measure in enumerate(unique_measures)
    }
    output_columns = {}
    for statistic in statistics:
        output_columns |= statistic.formula(
            *(F.col(column_names[measure]) for measure in statistic.measures)
        )
    add_measures = _prepare_measures(
        source,
        timeline,
        {name: measure for measure, name in column_names.items()},
        most_rows,
    )
    return (
        lambda df: add_measures(df)
        .withColumns(output_columns)
        .drop(*column_names.values())
    )


def with_measures(
    df: DataFrame,
    timeline: Timeline,
    measures: Measures,
    source: DataFrame | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Add one column per measure. Ties in the timeline's sort order are broken the same way for all measures.

    Detecting and summarizing skewed keys reads a few columns more than once. If `df` is expensive to
    recompute, pass a `source` DataFrame with the same rows in those columns. Pass `most_rows`, an
    upper bound on the row count, to skip a count job.
    """
    return _prepare_measures(
        df if source is None else source, timeline, measures, most_rows
    )(df)


def _prepare_measures(
    source: DataFrame, timeline: Timeline, measures: Measures, most_rows: int | None
) -> Callable[[DataFrame], DataFrame]:
    spark = source.sparkSession
    most_rows = source.count() if most_rows is None else most_rows
    rows_per_task = get_rows_per_task(spark, most_rows)
    if most_rows <= rows_per_task:
        return lambda df: measure_unsplit_keys(df, timeline, measures)

    lags = sorted(
        {count.lag for count in filter_by_type(measures, CountUpTo).values()} - {0}
    )
    split_points = SplitPoints.find(
        source,
        timeline.keys,
        timeline.order,
        get_rows_per_slice(spark, most_rows),
        lags,
    )
    if split_points is None:
        return lambda df: measure_unsplit_keys(df, timeline, measures, most_rows)
    if split_points.largest_key < rows_per_task:
        return lambda df: _measure_large_keys_separately(
            df, timeline, measures, split_points, most_rows
        )
    if split_points.largest_tie > rows_per_task:
        return lambda df: _measure_with_numbered_duplicates(
            df, timeline, measures, most_rows
        )
    digests = SliceDigests.make(source, timeline, measures, split_points)

    def measure_slices(df: DataFrame) -> DataFrame:
        slices_df = shuffle_slices(
            df,
            digests,
            timeline,
            measures,
            split_points,
            get_task_count(spark, most_rows),
        )
        measured_df = _apply_measures(slices_df, SliceFrames(timeline), measures)
        return measured_df.filter(F.isnull("_stands_for")).select(
            *df.columns, *measures
        )

    return measure_slices


def _measure_large_keys_separately(
    df: DataFrame,
    timeline: Timeline,
    measures: Measures,
    split_points: SplitPoints,
    most_rows: int,
) -> DataFrame:
    """Compute measures with a dedicated partition for each large key that still fits in one task.

    Those partitions come first, and small partitions of the other keys keep the remaining cores busy.
    """
    num_small_tasks = _SMALL_TASKS_PER_TASK * get_task_count(df.sparkSession, most_rows)
    partition_id = F.coalesce(
        "_key", split_points.key_count + F.pmod(F.hash(*timeline.keys), num_small_tasks)
    )
    assigned_df = split_points.attach(df).select(
        *df.columns, partition_id.alias("_task")
    )
    frames = WindowFrames(replace(timeline, keys=[*timeline.keys, "_task"]))
    return _apply_measures(
        assigned_df.repartitionById(split_points.key_count + num_small_tasks, "_task"),
        frames,
        measures,
    ).drop("_task")


def _measure_with_numbered_duplicates(
    df: DataFrame, timeline: Timeline, measures: Measures, most_rows: int
) -> DataFrame:
    """Compute measures with a row ID tiebreaker so duplicates can be split. Staging keeps IDs stable across passes."""
    numbered_df = stage(df.withColumn("_copy", F.monotonically_increasing_id()))
    tiebreak_timeline = replace(timeline, order=[*timeline.order, "_copy"])
    return with_measures(
        numbered_df, tiebreak_timeline, measures, most_rows=most_rows
    ).drop("_copy")


def measure_unsplit_keys(
    df: DataFrame, timeline: Timeline, measures: Measures, most_rows: int = 0
) -> DataFrame:
    """Add measures like `with_measures`, for keys that are each known to fit in one task."""
    return _apply_measures(
        repartition_by_keys(df, timeline.keys, most_rows),
        WindowFrames(timeline),
        measures,
    )


def _apply_measures(
    partitioned_df: DataFrame, frames: WindowFrames, measures: Measures
) -> DataFrame:
    timeline = frames.timeline
    if timeline.visibility:
        return _apply_versioned_measures(partitioned_df, timeline, measures)
    # Counts are ordered only by the time column. Apply them last so they reuse the other windows' sort.
    window_measures = sorted(
        filter_by_type(measures, WindowMeasure).items(),
        key=lambda entry: isinstance(entry[1], CountUpTo),
    )
    df = partitioned_df.withColumns(
        {name: measure.value(frames, name) for name, measure in window_measures}
    )
    if filter_by_type(measures, OrderStatistic):
        return with_order_statistics(df, timeline.keys, timeline.order, measures)
    return df


def _apply_versioned_measures(
    partitioned_df: DataFrame, timeline: Timeline, measures: Measures
) -> DataFrame:
    """Compute versioned measures in NumPy, since a window frame can't filter rows against the current row."""
    counts = {
        name: count.lag for name, count in filter_by_type(measures, CountUpTo).items()
    }
    previous, means = (
        {
            name: astuple(measure)
            for name, measure in filter_by_type(measures, measure_type).items()
        }
        for measure_type in (Previous, RecentMean)
    )
    if unsupported := measures.keys() - {*counts, *previous, *means}:
        raise ValueError(f"a timeline with versions can't give {sorted(unsupported)}")
    output_fields = [StructField(name, WHOLE) for name in counts]
    output_fields += [
        StructField(name, partitioned_df.schema[column].dataType)
        for name, (column, _) in previous.items()
    ]
    output_fields += [StructField(name, REAL) for name in means]
    timeline_columns = {
        "visibility": tuple(timeline.visibility),
        "clock": timeline.clock,
        "weight": timeline.weight,
    }
    kernel = partial(
        measure_visible,
        **timeline_columns,
        counts=counts,
        previous=previous,
        means=means,
    )
    measure_columns = (measure.column for measure in measures.values())
    required_columns = {
        *timeline.visibility,
        timeline.clock,
        timeline.weight,
        "_lag",
        *measure_columns,
    }
    input_columns = [
        name for name in partitioned_df.columns if name in required_columns
    ]
    return scan_groups(
        partitioned_df,
        timeline.keys,
        timeline.order,
        input_columns,
        kernel,
        output_fields,
    )
