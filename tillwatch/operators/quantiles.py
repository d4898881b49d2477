"""Exact column quantiles without sorting or collecting the values.

Spark's exact `percentile` holds every distinct value in a single task. Here, each pass builds a
histogram with a bounded number of buckets, and the next pass refines only the buckets containing
a target rank. Two to four passes resolve any number of quantiles across any number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns

_BUCKETS_PER_DOUBLING = 16
_LINEAR_BUCKETS = 16_384
# Offset that keeps the base-2 logarithm positive even for the smallest positive DOUBLE.
_EXPONENT_OFFSET = 1080


class _ValueRange(NamedTuple):
    """A column's value range from `low` to `high` inclusive; unbounded if no bounds are given."""

    column: str
    low: float | None = None
    high: float | None = None

    def bucket(self) -> Column:
        """Return a non-decreasing bucket index: logarithmic if unbounded, otherwise linear; null if out of range."""
        value = F.col(self.column)
        if self.low is None:
            magnitude = F.zeroifnull(F.log2(F.abs(value)) + _EXPONENT_OFFSET)
            return F.floor(F.sign(value) * magnitude * _BUCKETS_PER_DOUBLING)
        normalized = (value - self.low) / (self.high - self.low)
        return F.when(
            value.between(self.low, self.high), F.floor(normalized * _LINEAR_BUCKETS)
        )


class _Bucket(NamedTuple):
    low: float
    high: float
    rows: int


def compute_exact_quantiles(
    df: DataFrame, percents_by_column: Mapping[str, Sequence[int]]
) -> dict[tuple[str, int], float | None]:
    """Return linearly interpolated quantiles of finite DOUBLE columns, keyed by (column, percent).

    Nulls are ignored, and a column with no values yields None. Positions use integer arithmetic,
    so a quantile that coincides with a data value returns exactly that value.
    """
    histograms = _build_histograms(
        df, [_ValueRange(column) for column in percents_by_column]
    )
    positions = {}
    for column, percents in percents_by_column.items():
        if count := sum(bucket.rows for bucket in histograms[_ValueRange(column)]):
            positions.update(
                {
                    (column, percent): divmod(percent * (count - 1), 100)
                    for percent in percents
                }
            )
    searches = {
        (column, rank): (_ValueRange(column), rank)
        for (column, _), (index, remainder) in positions.items()
        for rank in (index, index + bool(remainder))
    }

    resolved_values = {}
    while searches:
        searches = {
            target: _narrow_range(value_range, rank, histograms[value_range])
            for target, (value_range, rank) in searches.items()
        }
        resolved_values.update(
            {
                target: value_range.low
                for target, (value_range, _) in searches.items()
                if value_range.low == value_range.high
            }
        )
        searches = {
            target: search
            for target, search in searches.items()
            if target not in resolved_values
        }
        if searches:
            histograms = _build_histograms(
                df, sorted({value_range for value_range, _ in searches.values()})
            )

    quantiles = {
        (column, percent): None
        for column, percents in percents_by_column.items()
        for percent in percents
    }
    for (column, percent), (index, remainder) in positions.items():
        lower = resolved_values[column, index]
        upper = resolved_values[column, index + bool(remainder)]
        quantiles[column, percent] = lower + (upper - lower) * (remainder / 100)
    return quantiles


def _narrow_range(
    value_range: _ValueRange, rank: int, buckets: Sequence[_Bucket]
) -> tuple[_ValueRange, int]:
    """Return the range of the bucket containing `rank` (a single value once resolved) and the rank within it."""
    for low, high, count in buckets:
        if rank < count:
            return (
                _ValueRange(
                    value_range.column,
                    high if rank == count - 1 else low,
                    low if rank == 0 else high,
                ),
                rank,
            )
        rank -= count
    raise RuntimeError(f"the values of {value_range.column} changed between two passes")


def _build_histograms(
    df: DataFrame, value_ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, list[_Bucket]]:
    entries = [
        F.struct(
            *alias_columns(
                span=F.lit(index),
                value=F.col(value_range.column),
                bucket=value_range.bucket(),
            )
        )
        for index, value_range in enumerate(value_ranges)
    ]
    buckets_df = (
        df.select(F.inline(F.array(*entries)))
        .filter(F.isnotnull("bucket"))
        .groupBy("span", "bucket")
        .agg(*alias_columns(low=F.min("value"), high=F.max("value"), size=F.count("*")))
    )
    histograms = {value_range: [] for value_range in value_ranges}
    for row in sorted(buckets_df.collect()):
        histograms[value_ranges[row.span]].append(_Bucket(row.low, row.high, row.size))
    return histograms
