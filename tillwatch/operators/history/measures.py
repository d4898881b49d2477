"""Measures computed over a row's history. "Past" refers to preceding rows with the same key in timeline order."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Literal, NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns
from tillwatch.operators.history.timeline import WindowFrames


class Measure(ABC):
    """An output column of `with_measures`, computed from at most one input `column`."""

    column: str | None


class WindowMeasure(Measure):
    """A measure that can be computed with window functions."""

    @abstractmethod
    def within(self, frames: WindowFrames) -> Column:
        """Compute the measure using only the rows in the window frames."""

    def continued(self, frames: WindowFrames, carry: Column) -> Column:
        """Compute the measure for one slice of a history. `carry` is null if nothing is carried over."""
        return self.within(frames)

    def value(self, frames: WindowFrames, name: str) -> Column:
        carry = frames.carry(name)
        return self.within(frames) if carry is None else self.continued(frames, carry)


@dataclass(frozen=True)
class CountUpTo(WindowMeasure):
    """The number of rows with the same key whose clock is at most the current row's clock minus `lag`.

    Subtracting two cumulative counts gives a trailing window count in linear time, whereas Spark
    would recompute a sliding frame for every row.
    """

    lag: int = 0
    column = None

    def within(self, frames: WindowFrames) -> Column:
        return F.zeroifnull(F.sum(frames.weight(self.lag)).over(frames.up_to(self.lag)))


@dataclass(frozen=True)
class LookbackMeasure(WindowMeasure):
    """A measure that reads at most `depth` preceding rows."""

    column: str
    depth: int = 1


class Previous(LookbackMeasure):
    """The column value lagged by `depth` rows."""

    def within(self, frames: WindowFrames) -> Column:
        return F.lag(self.column, self.depth).over(frames.in_order)


class RecentMean(LookbackMeasure):
    """The rolling mean of the non-null values in the preceding `depth` rows."""

    def within(self, frames: WindowFrames) -> Column:
        return F.avg(self.column).over(frames.in_order.rowsBetween(-self.depth, -1))


class CarryOverMeasure(WindowMeasure):
    """A measure for which each slice needs only one carry value from the other slices of its key."""

    @abstractmethod
    def summary(self) -> Column:
        """Return the partial aggregate expression for one slice."""

    @abstractmethod
    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        """Compute a slice's carry value using window frames over its key's partial aggregates."""


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


class _Aggregator(NamedTuple):
    of_rows: Callable[..., Column]
    of_parts: Callable[..., Column]
    of_two_parts: Callable[..., Column]


_AGGREGATORS = {
    "count": _Aggregator(F.count, F.sum, _null_safe_add),
    "sum": _Aggregator(F.sum, F.sum, _null_safe_add),
    "min": _Aggregator(F.min, F.min, F.least),
    "max": _Aggregator(F.max, F.max, F.greatest),
}


@dataclass(frozen=True)
class _AggregateMeasure(CarryOverMeasure):
    fold: Literal["count", "sum", "min", "max"]
    column: str

    def summary(self) -> Column:
        return _AGGREGATORS[self.fold].of_rows(self.column)


class Past(_AggregateMeasure):
    """The SQL aggregate `fold` of a column over all preceding rows."""

    def within(self, frames: WindowFrames) -> Column:
        return (
            _AGGREGATORS[self.fold].of_rows(frames.own(self.column)).over(frames.past)
        )

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        return _AGGREGATORS[self.fold].of_parts(summary).over(slice_frames.past)

    def continued(self, frames: WindowFrames, carry: Column) -> Column:
        return _AGGREGATORS[self.fold].of_two_parts(carry, self.within(frames))


class Total(_AggregateMeasure):
    """The SQL aggregate `fold` of a column over all rows with the same key, including later rows."""

    def within(self, frames: WindowFrames) -> Column:
        return _AGGREGATORS[self.fold].of_rows(self.column).over(frames.whole)

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        return _AGGREGATORS[self.fold].of_parts(summary).over(slice_frames.whole)

    def continued(self, frames: WindowFrames, carry: Column) -> Column:
        return F.coalesce(carry, self.within(frames))


@dataclass(frozen=True)
class PastMean(CarryOverMeasure):
    """The mean of a non-null column over all preceding rows."""

    column: str

    def within(self, frames: WindowFrames) -> Column:
        return F.avg(self.column).over(frames.past)

    def summary(self) -> Column:
        return F.struct(*alias_columns(rows=F.count("*"), total=F.sum(self.column)))

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        return F.struct(
            *(
                F.sum(summary[field]).over(slice_frames.past).alias(field)
                for field in ("rows", "total")
            )
        )

    def continued(self, frames: WindowFrames, carry: Column) -> Column:
        total = Past("sum", self.column).continued(frames, carry["total"])
        return F.try_divide(
            total, Past("count", self.column).continued(frames, carry["rows"])
        )


@dataclass(frozen=True)
class PastStddev(CarryOverMeasure):
    """The sample standard deviation of a non-null column over all preceding rows; exactly 0 if all are equal.

    Slices are merged using sums of squared deviations (Chan, Golub and LeVeque, 1979), which is
    numerically stable when the variance is small relative to the mean.
    """

    column: str

    def within(self, frames: WindowFrames) -> Column:
        return F.stddev_samp(self.column).over(frames.past)

    def summary(self) -> Column:
        count = F.count("*")
        min_value = F.min(self.column)
        max_value = F.max(self.column)
        mean = F.when(min_value == max_value, min_value).otherwise(F.avg(self.column))
        return F.struct(
            *alias_columns(
                rows=count, mean=mean, squares=F.var_pop(self.column) * count
            )
        )

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        reference_mean = F.first(summary["mean"]).over(slice_frames.whole)
        offset = summary["mean"] - reference_mean
        moments = (
            summary["rows"],
            summary["rows"] * offset,
            summary["squares"] + summary["rows"] * offset**2,
        )
        count, total, sum_squares = (
            F.sum(moment).over(slice_frames.past) for moment in moments
        )
        return F.struct(
            *alias_columns(
                rows=count,
                mean=reference_mean + total / count,
                squares=sum_squares - total**2 / count,
            )
        )

    def continued(self, frames: WindowFrames, carry: Column) -> Column:
        count, mean, variance, min_value = (
            agg_func(frames.own(self.column)).over(frames.past)
            for agg_func in (F.count, F.avg, F.var_pop, F.min)
        )
        total_count = _null_safe_add(carry["rows"], count)
        mean_delta = F.when(variance == 0, min_value).otherwise(mean) - carry["mean"]
        correction = F.try_divide(mean_delta**2 * count * carry["rows"], total_count)
        sum_squares = _null_safe_add(carry["squares"], variance * count) + F.zeroifnull(
            correction
        )
        return F.sqrt(F.try_divide(sum_squares, total_count - 1))


@dataclass(frozen=True)
class Entropy(WindowMeasure):
    """Shannon entropy in bits of a column's non-null values over all rows with the same key."""

    column: str
    smoothing: float = 0.0

    def within(self, frames: WindowFrames) -> Column:
        value_window = frames.group.orderBy(self.column)
        value_count = F.count(self.column).over(
            value_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        non_null_count = F.count(self.column).over(
            value_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        return F.zeroifnull(
            F.avg(self._surprise(value_count, non_null_count)).over(frames.whole)
        )

    def continued(self, frames: WindowFrames, carry: Column) -> Column:
        return F.coalesce(carry, self.within(frames))

    def per_key(self, df: DataFrame, key: str, name: str) -> DataFrame:
        """Compute the entropy carry value for a few skewed keys, pre-aggregating counts before the shuffle."""
        value_counts_df = df.groupBy(key, self.column).agg(
            F.count(self.column).alias("_equal")
        )
        totals_df = value_counts_df.groupBy(key).agg(F.sum("_equal").alias("_known"))
        value_count = F.col("_equal")
        non_null_count = F.col("_known")
        entropy = F.zeroifnull(
            F.sum(
                F.try_divide(value_count, non_null_count)
                * self._surprise(value_count, non_null_count)
            )
        )
        return (
            value_counts_df.join(F.broadcast(totals_df), key)
            .groupBy(key)
            .agg(entropy.alias(name))
        )

    def _surprise(self, value_count: Column, non_null_count: Column) -> Column:
        return -F.log2(
            F.try_divide(F.nullifzero(value_count), non_null_count) + self.smoothing
        )


@dataclass(frozen=True)
class OrderStatistic(Measure):
    """A rank-based measure over the preceding values of a non-null DOUBLE column.

    Computed in NumPy because Spark's `percentile` would re-sort all preceding values for every row.
    """

    column: str


@dataclass(frozen=True)
class PastQuantile(OrderStatistic):
    """The exact, linearly interpolated quantile of the preceding values."""

    fraction: float


class PastSpread(OrderStatistic):
    """The median of the preceding rows' absolute deviations, each from the median of the rows before it."""


class PastRank(OrderStatistic):
    """The number of preceding values less than or equal to the current row's value."""


Measures = Mapping[str, Measure]
Kind = TypeVar("Kind", bound=Measure)


def filter_by_type(measures: Measures, measure_type: type[Kind]) -> dict[str, Kind]:
    return {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, measure_type)
    }
