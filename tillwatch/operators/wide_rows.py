"""Add derived columns to wide rows while keeping those rows out of the shuffles that compute the columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tillwatch.functions.columns import alias_columns
from tillwatch.kernels.parcels import pack, join_one_to_one, deserialize_tables
from tillwatch.operators.skew import (
    SkewedKeys,
    null_safe_join,
    get_rows_per_slice,
    get_task_count,
    get_rows_per_task,
)
from tillwatch.sources.folders import stage

_DIGEST_COLUMNS = ("_digest", "_check")
# Each task deserialises all of its rows at once, so it gets half the usual row count.
_TASK_COUNT_MULTIPLIER = 2
# Above this task count, batches may be too small to justify the serialisation overhead.
MOST_TASKS_FOR_PARCELS = 1_024


class WideRows:
    """A wide DataFrame that exposes `input_cols` as the `narrow` projection and joins results back in `with_columns`.

    The wide rows are shuffled once, as compressed batches, and that shuffle also clusters them by `partition_id`,
    their output partition number. Results are joined back on a 96-bit hash of the input columns.
    Rows with identical inputs are interchangeable and are matched one-to-one with their results. `rows` is
    scanned several times, so it should be cheap to read and must be deterministic.
    """

    def __init__(
        self, rows: DataFrame, input_cols: Sequence[str], partition_id: Column
    ):
        spark = rows.sparkSession
        self._schema = rows.schema
        partition_counts = (
            rows.groupBy(partition_id.alias("_part")).count().toArrow().sort_by("_part")
        )
        sizes = partition_counts["count"].to_numpy()
        self.count = int(sizes.sum())
        self._tasks = (
            get_task_count(spark, _TASK_COUNT_MULTIPLIER * self.count)
            or spark.sparkContext.defaultParallelism
        )

        # Map partitions to contiguous row offsets and give each task an equal range. Small partitions are not split.
        layout = {
            "_start": sizes.cumsum() - sizes,
            "_width": np.where(sizes > get_rows_per_slice(spark, self.count), sizes, 1),
        }
        self._layout = spark.createDataFrame(
            pa.table({"_part": partition_counts["_part"], **layout})
        )

        # Spark's hash functions skip nulls, so also hash a null indicator for each column.
        key_cols = [*input_cols, *map(F.isnull, input_cols)]
        if self.count > get_rows_per_task(spark) and SkewedKeys.find(
            rows.select(_digest_of(key_cols)), _DIGEST_COLUMNS
        ):
            # Splitting duplicate rows needs a surrogate key. Materialise it so that every scan sees the same IDs.
            rows = stage(rows.withColumn("_number", F.monotonically_increasing_id()))
            key_cols = ["_number"]
        self._rows = rows.select(
            *self._schema.names, partition_id.alias("_part"), *_digest_of(key_cols)
        )
        self.narrow = self._rows.select(*input_cols, "_part", *_DIGEST_COLUMNS)

    def with_columns(self, derived_df: DataFrame, new_cols: Sequence[str]) -> DataFrame:
        """Add `new_cols` from `derived_df`, which must contain each row of `narrow` exactly once, with its columns."""
        fields = [*self._schema, *(derived_df.schema[name] for name in new_cols)]
        schema = StructType(
            [StructField(field.name, field.dataType) for field in fields]
        )
        arrow_schema = to_arrow_schema(schema)
        use_packing = self._tasks <= MOST_TASKS_FOR_PARCELS

        def join_results(wide: pa.Table, results: pa.Table) -> pa.Table:
            joined = join_one_to_one(
                deserialize_tables(wide) if use_packing else wide,
                results,
                _DIGEST_COLUMNS,
                new_cols,
            )
            return joined.select(arrow_schema.names).cast(arrow_schema)

        wide, results = self._placed(self._rows), self._placed(
            derived_df.select("_part", *_DIGEST_COLUMNS, *new_cols)
        )
        # Without packing, re-alias the columns so Spark can distinguish them from those on the results side.
        wide = (
            wide.mapInArrow(pack, "_task int, _parcel binary")
            if use_packing
            else wide.toDF(*wide.columns)
        )
        wide, results = (
            df.repartitionById(self._tasks, "_task").groupBy("_task")
            for df in (wide, results)
        )
        return wide.cogroup(results).applyInArrow(join_results, schema)

    def _placed(self, rows: DataFrame) -> DataFrame:
        row_offset = F.col("_start") + F.pmod("_check", "_width")
        task_id = F.floor(
            row_offset / max(math.ceil(self.count / self._tasks), 1)
        ).cast("int")
        with_layout_df = null_safe_join(rows, F.broadcast(self._layout), ["_part"])
        return with_layout_df.withColumn("_task", task_id).drop(*self._layout.columns)


def _digest_of(key_cols: Sequence[Column | str]) -> list[Column]:
    return alias_columns(_digest=F.xxhash64(*key_cols), _check=F.hash(*key_cols))
