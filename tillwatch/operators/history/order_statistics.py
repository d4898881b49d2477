"""Exact running quantiles and ranks, including over histories too large for a single task.

Each skewed key is split by time into slices and by value into bins. Row counts per slice and bin
give each slice a histogram of the preceding values. Within a slice, a quantile's rank shifts by
at most the slice's row count. Each slice therefore receives the exact preceding values for the
few bins around that rank, and one weighted proxy row for each remaining bin.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns
from tillwatch.kernels.order import order_statistics, weight_not_above
from tillwatch.operators.cuts import SplitPoints
from tillwatch.operators.history.measures import (
    Measures,
    OrderStatistic,
    PastQuantile,
    PastRank,
    PastSpread,
    filter_by_type,
)
from tillwatch.operators.scan import scan_groups
from tillwatch.operators.skew import repartition_by_keys
from tillwatch.schemas import REAL, WHOLE, fields
from tillwatch.sources.folders import stage

# Optional boolean column. When false, the row's order statistics are skipped, but it still contributes to other rows.
WANTED = "_wanted"

_SLICE = ["_key", "_slice"]
_BIN = ["_key", "_bin"]
_PROXY_COLUMNS = ("_stands_for", "_value", "_distance", "_not_above")
# Padding on both sides of a quantile's rank range, to allow for rounding and interpolation.
_MARGIN = 3


def with_order_statistics(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Add a column for each order statistic in `measures`. The input must already be partitioned by `keys`."""
    quantiles = {
        name: measure.fraction
        for name, measure in filter_by_type(measures, PastQuantile).items()
    }
    spreads = list(filter_by_type(measures, PastSpread))
    ranks = list(filter_by_type(measures, PastRank))
    column = _get_input_column(measures)
    input_columns = [
        name
        for name in (column, WANTED, *_PROXY_COLUMNS)
        if name in partitioned_df.columns
    ]
    kernel = partial(
        order_statistics,
        column=column,
        quantiles=quantiles,
        spreads=spreads,
        ranks=ranks,
    )
    output_fields = fields(REAL, " ".join([*quantiles, *spreads])) + fields(
        WHOLE, " ".join(ranks)
    )
    return scan_groups(
        partitioned_df, keys, order_columns, input_columns, kernel, output_fields
    )


def build_value_proxies(
    skewed_df: DataFrame,
    order_columns: Sequence[str],
    measures: Measures,
    rows_per_bin: int,
) -> list[DataFrame]:
    """Build the proxy rows that each slice of a skewed key needs for the order statistics in `measures`."""
    if not filter_by_type(measures, OrderStatistic):
        return []
    column = _get_input_column(measures)
    grid = _SliceBinGrid(skewed_df.withColumn("_value", F.col(column)), rows_per_bin)
    fractions = {
        measure.fraction for measure in filter_by_type(measures, PastQuantile).values()
    }
    proxy_dfs = [grid.rank_offsets()] if filter_by_type(measures, PastRank) else []
    if filter_by_type(measures, PastSpread):
        value_proxies_df = stage(grid.values_around({*fractions, 0.5}))
        deviation_grid = _SliceBinGrid(
            stage(
                _compute_median_deviations(
                    skewed_df, value_proxies_df, order_columns, column
                )
            ),
            rows_per_bin,
        )
        proxy_dfs += [
            value_proxies_df,
            deviation_grid.values_around({0.5}).withColumnRenamed(
                "_value", "_distance"
            ),
        ]
    elif fractions:
        proxy_dfs.append(grid.values_around(fractions))
    return proxy_dfs


def _get_input_column(measures: Measures) -> str:
    columns = {
        measure.column for measure in filter_by_type(measures, OrderStatistic).values()
    }
    if len(columns) != 1:
        raise ValueError(
            f"order statistics that are computed together must share one column, not {sorted(columns)}"
        )
    return columns.pop()


def _compute_median_deviations(
    skewed_df: DataFrame,
    value_proxies_df: DataFrame,
    order_columns: Sequence[str],
    column: str,
) -> DataFrame:
    """Return each row's absolute deviation from the median of its preceding rows as `_value`."""
    data_df = skewed_df.select(
        *_SLICE, "_last_slice", *dict.fromkeys([*order_columns, column])
    )
    combined_df = data_df.unionByName(
        value_proxies_df, allowMissingColumns=True
    ).repartition(*_SLICE)
    medians_df = with_order_statistics(
        combined_df, _SLICE, order_columns, {"_median": PastQuantile(column, 0.5)}
    )
    deviation = F.abs(F.col(column) - F.col("_median"))
    return medians_df.filter(F.isnotnull("_median")).select(
        *_SLICE, "_last_slice", deviation.alias("_value")
    )


class _SliceBinGrid:
    """The `_value` entries of the skewed keys, indexed by time slice and value bin."""

    def __init__(self, rows: DataFrame, rows_per_bin: int):
        bins = SplitPoints.find(rows, ["_key"], ["_value"], rows_per_bin)
        rows = rows.select(*_SLICE, "_last_slice", "_value")
        self.points = (
            bins.with_piece(bins.attach(rows), "_bin")
            if bins
            else rows.withColumn("_bin", F.lit(0))
        )
        self.most_bins = bins.largest_key // rows_per_bin + 1 if bins else 1

    def values_around(self, fractions: Collection[float]) -> DataFrame:
        """Return each slice's preceding values near the given quantiles, plus one proxy per remaining bin."""
        slice_window = Window.partitionBy(*_SLICE)
        prior_rows = F.sum("_inside").over(slice_window)
        slice_rows = F.sum("_own").over(slice_window)
        min_rank = F.col("_below") - _MARGIN
        max_rank = F.col("_below") + F.col("_inside") + slice_rows + _MARGIN
        is_near = reduce(
            or_,
            (
                (fraction * (prior_rows + slice_rows)).between(min_rank, max_rank)
                for fraction in sorted(fractions)
            ),
        )
        cells_df = (
            self._cells().withColumn("_near", is_near).filter(F.col("_inside") > 0)
        )

        # All slices may need the same middle bin. Adding the source slice to the join key reduces that skew.
        source_slice = F.explode_outer(
            F.when(F.col("_near"), F.sequence(F.lit(0), F.col("_slice") - 1))
        )
        lookups_df = cells_df.select(
            *_BIN, "_slice", "_inside", "_any_value", source_slice.alias("_giving")
        )
        value_counts_df = self._value_counts().withColumnRenamed("_slice", "_giving")
        joined_df = lookups_df.fillna(-1, "_giving").join(
            value_counts_df, [*_BIN, "_giving"], "left"
        )
        weight = F.when(F.col("_giving") < 0, F.col("_inside")).otherwise(
            F.col("_rows")
        )
        return (
            joined_df.filter(weight.isNotNull())
            .groupBy(*_SLICE, F.coalesce("_value", "_any_value").alias("_value"))
            .agg(F.sum(weight).alias("_stands_for"))
        )

    def rank_offsets(self) -> DataFrame:
        """For each value in a slice, count the smaller or equal values in earlier slices as `_not_above`."""
        # Values sort descending within a slice, so any smaller or equal preceding value is from an earlier slice.
        counts_df = (
            self._value_counts()
            .withColumn("_falling", -F.col("_value"))
            .repartition(*_BIN)
        )
        kernel = partial(
            weight_not_above, column="_value", weight="_rows", name="_same_bin"
        )
        output_fields = fields(WHOLE, "_same_bin")
        ranked_df = scan_groups(
            counts_df,
            _BIN,
            ["_slice", "_falling"],
            ["_value", "_rows"],
            kernel,
            output_fields,
        )
        offsets = alias_columns(
            _not_above=F.col("_below") + F.col("_same_bin"), _stands_for=F.lit(0)
        )
        return ranked_df.join(self._cells(), [*_BIN, "_slice"]).select(
            *_SLICE, "_value", *offsets
        )

    def _value_counts(self) -> DataFrame:
        return self.points.groupBy(*_BIN, "_slice", "_value").agg(
            F.count("*").alias("_rows")
        )

    def _cells(self) -> DataFrame:
        """Per slice and bin, count the slice's `_own` rows and earlier slices' rows `_inside` and `_below` the bin."""
        counts_df = self.points.groupBy(
            *_BIN, F.col("_slice").alias("_from"), "_last_slice"
        ).agg(*alias_columns(_rows=F.count("*"), _any_value=F.min("_value")))
        # Sparse counts can explode into a large dense grid, so size the partitions for the grid.
        counts_df = repartition_by_keys(counts_df, _BIN, self.most_bins**2)
        bin_window = Window.partitionBy(*_BIN).orderBy("_from")
        end_slice = F.coalesce(F.lead("_from").over(bin_window) - 1, "_last_slice")
        cumulative_df = counts_df.withColumns(
            {"_until": end_slice, "_so_far": F.sum("_rows").over(bin_window)}
        )
        cell_rows = F.when(F.col("_slice") == F.col("_from"), F.col("_rows")).otherwise(
            0
        )
        filled_df = cumulative_df.withColumn(
            "_slice", F.explode(F.sequence("_from", "_until"))
        )
        cells_df = filled_df.select(
            *_BIN,
            "_slice",
            "_any_value",
            *alias_columns(_own=cell_rows, _inside=F.col("_so_far") - cell_rows),
        )
        slice_window = Window.partitionBy(*_SLICE).orderBy("_bin")
        return cells_df.withColumn(
            "_below", F.sum("_inside").over(slice_window) - F.col("_inside")
        )
