"""Range partitioning of skewed keys into slices of roughly equal size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns
from tillwatch.operators.skew import SAMPLED_ROWS_PER_PIECE, null_safe_join


@dataclass(frozen=True)
class SplitPoints:
    """Split points for each skewed key, used to assign rows to slices without a shuffle.

    `table` maps each skewed key to an ID (`_key`) and its sorted split points (`_cuts`). A split falls
    just before a value of the leading sort column, or `_within` it if that value's rows exceed one slice.
    """

    keys: Sequence[str]
    order: Sequence[str]
    table: DataFrame
    key_count: int
    piece_rows: int
    # Estimated row counts of the largest key and of the largest unsplittable group tied on all sort columns.
    largest_key: int
    largest_tie: int

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_slice: int,
        lags: Sequence[int] = (),
    ) -> SplitPoints | None:
        """Choose split points from a small sample, or return None if no key needs splitting.

        With `lags`, slices are also balanced on the rows that precede them by those offsets in the
        leading sort column. Sampling affects only the partitioning, never the results.
        """
        points_df = (
            _sample_split_points(df, keys, order, rows_per_slice, lags)
            .groupBy(*keys, "_cut")
            .count()
        )
        key_aggs = alias_columns(
            _cuts=F.sort_array(F.collect_list("_cut")),
            _marks=F.sum("count"),
            _tied=F.max("count"),
        )
        # There is one split point per slice, so `rows_per_slice` bounds the data collected to the driver.
        arrow_table = points_df.groupBy(*keys).agg(*key_aggs).toArrow()
        if not len(arrow_table):
            return None
        largest_key, largest_tie = (
            rows_per_slice * pc.max(arrow_table[column]).as_py()
            for column in ("_marks", "_tied")
        )
        if "_key" not in keys:
            arrow_table = arrow_table.append_column(
                "_key", pa.array(range(len(arrow_table)), pa.int32())
            )
        table = df.sparkSession.createDataFrame(
            arrow_table.drop_columns(["_marks", "_tied"])
        )
        return cls(
            keys,
            order,
            table,
            len(arrow_table),
            rows_per_slice,
            largest_key,
            largest_tie,
        )

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add `_key` and `_cuts`, both null for non-skewed keys. Drop `_cuts` before any shuffle."""
        return null_safe_join(df, F.broadcast(self.table), self.keys, how)

    def attach_by_number(self, df: DataFrame) -> DataFrame:
        """Add `_cuts` with a broadcast join on `_key`."""
        return df.join(F.broadcast(self.table.select("_key", "_cuts")), "_key")

    def with_piece(self, attached_df: DataFrame, name: str) -> DataFrame:
        """Add each row's zero-based slice index within its key."""
        sort_key = _point(self.order, F.lit(True))
        return self._with_cuts_passed(
            attached_df, name, lambda point: point <= sort_key
        )

    def with_first_piece_of(
        self, attached_df: DataFrame, name: str, value: Column
    ) -> DataFrame:
        """Add the index of the first slice that can contain `value` in the leading sort column."""
        leading_column = self.order[0]
        return self._with_cuts_passed(
            attached_df,
            name,
            lambda point: F.when(
                point["_within"], point[leading_column] < value
            ).otherwise(point[leading_column] <= value),
        )

    def start_of(self, slice_column: str) -> Column:
        """Return a slice's lower bound in the leading sort column, or null for a key's first slice."""
        return F.get("_cuts", F.col(slice_column) - 1)[self.order[0]]

    def _with_cuts_passed(
        self, df: DataFrame, name: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the number of leading split points that satisfy `predicate`, using binary search.

        The search is unrolled so it stays in generated code and never copies the array.
        """
        position = F.lit(0)
        max_points = self.largest_key // self.piece_rows
        for bit in reversed(range(max_points.bit_length())):
            candidate = position + (1 << bit)
            df = df.withColumn(
                name,
                F.when(predicate(F.get("_cuts", candidate - 1)), candidate).otherwise(
                    position
                ),
            )
            position = F.col(name)
        # The generator blocks predicate pushdown. A filter pushed into the search would double in size at each step.
        return df.withColumn(name, F.explode(F.array(position)))


def _sample_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rows_per_slice: int,
    lags: Sequence[int],
) -> DataFrame:
    """Sample one split point (`_cut`) per slice of each key. Ties in the sort order yield duplicate points."""
    fraction = min(1.0, SAMPLED_ROWS_PER_PIECE / rows_per_slice)
    leading_column = F.col(order[0])
    sample_df = df.select(*keys, *order).sample(fraction, seed=0)
    shifted_df = sample_df.withColumn(
        order[0],
        F.explode(F.array(leading_column, *(leading_column + lag for lag in lags))),
    )

    key_window = Window.partitionBy(*keys).orderBy(*order)
    step = round(fraction * rows_per_slice) * (1 + len(lags))
    numbered_df = shifted_df.withColumn("_place", F.row_number().over(key_window) - 1)
    points_df = numbered_df.filter(
        (F.col("_place") > 0) & (F.col("_place") % step == 0)
    )
    return points_df.withColumn(
        "_cut",
        _point(
            order, F.lag(leading_column).over(key_window).eqNullSafe(leading_column)
        ),
    )


def _point(order: Sequence[str], within: Column) -> Column:
    return F.struct(order[0], within.alias("_within"), *order[1:])
