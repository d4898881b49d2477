"""Proxy rows for counts and lookbacks that cross slice boundaries. See `slices` for the internal columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns
from tillwatch.operators.cuts import SplitPoints
from tillwatch.operators.history.measures import LookbackMeasure
from tillwatch.operators.history.timeline import Timeline

_MIN_TICK = -(2**62)


def build_tick_proxies(
    skewed_df: DataFrame,
    timeline: Timeline,
    split_points: SplitPoints,
    lags: Sequence[int],
) -> DataFrame:
    """Build proxy rows holding the weight of earlier ticks, for each lag.

    A row starts counting at its clock value plus the lag. The slice containing that point needs the
    row's exact tick, unless it already has the row. Later slices only need it in a running total.
    """
    clock = F.col(timeline.clock)
    effective_slice = F.col("_due_in")
    is_total = F.col("_clock") == _MIN_TICK
    per_lag_df = split_points.attach_by_number(skewed_df).withColumn(
        "_lag", F.explode(F.lit(lags))
    )
    group_keys = ["_key", "_lag", *timeline.version_columns, "_clock"]
    increments_df = (
        split_points.with_first_piece_of(per_lag_df, "_due_in", clock + F.col("_lag"))
        .withColumn("_clock", F.explode(F.array(clock, F.lit(_MIN_TICK))))
        .filter(is_total | F.col("_on_cut") | (effective_slice != F.col("_slice")))
        .groupBy(
            *group_keys,
            "_last_slice",
            F.when(is_total, effective_slice + 1)
            .otherwise(effective_slice)
            .alias("_from"),
        )
        .agg(F.sum("_weight").alias("_share"))
        .filter(F.col("_from") <= F.col("_last_slice"))
    )

    # Accumulate totals across slices and forward-fill each one until the next increment.
    window = Window.partitionBy(*group_keys).orderBy("_from")
    end_slice = F.when(
        is_total, F.coalesce(F.lead("_from").over(window) - 1, "_last_slice")
    ).otherwise(F.col("_from"))
    cumulative_df = increments_df.withColumns(
        {"_weight": F.sum("_share").over(window), "_until": end_slice}
    )
    target_slice = F.explode(F.sequence("_from", "_until"))
    return cumulative_df.select(
        *group_keys,
        "_weight",
        *alias_columns(_slice=target_slice, _stands_for=F.lit(0)),
    )


def build_lookback_proxies(
    skewed_df: DataFrame,
    timeline: Timeline,
    split_points: SplitPoints,
    measures: Sequence[LookbackMeasure],
) -> DataFrame:
    """Copy the rows within lookback depth before each slice, per version if the timeline is versioned.

    Copies are assigned the slice's start tick, so they sort immediately before its data rows.
    """
    order_columns = timeline.order
    version_columns = timeline.version_columns
    depth = max(measure.depth for measure in measures)
    descending_window = Window.partitionBy("_key", "_slice", *version_columns).orderBy(
        *map(F.desc, order_columns)
    )
    tails_df = skewed_df.withColumn(
        "_from_end", F.row_number().over(descending_window)
    ).filter(F.col("_from_end") <= depth)

    end_slice = F.lead("_slice", depth).over(
        Window.partitionBy("_key", *version_columns).orderBy("_slice", *order_columns)
    )
    lookback_df = tails_df.withColumn(
        "_until", F.coalesce(end_slice, "_last_slice")
    ).filter(F.col("_until") > F.col("_slice"))
    proxies_df = lookback_df.withColumn(
        "_slice", F.explode(F.sequence(F.col("_slice") + 1, "_until"))
    )

    columns = dict.fromkeys(
        [
            "_key",
            "_slice",
            *order_columns,
            *version_columns,
            *(measure.column for measure in measures),
        ]
    )
    return split_points.attach_by_number(proxies_df).select(
        *columns,
        *alias_columns(_clock=split_points.start_of("_slice"), _stands_for=F.lit(0)),
    )
