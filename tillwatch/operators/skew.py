"""Task sizing and skew-resistant joins that use broadcasting or key salting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources.folders import stage

TASK_ROWS_SETTING = "spark.tillwatch.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Upper bound on the number of splits per table. It keeps any DataFrame with one row per skewed key
# or per split small enough to broadcast, regardless of the table's size.
MAX_PIECES = 262_144
# This many splits add little overhead, even for a small table.
_SAFE_PIECE_COUNT = 1_024

_SLICES_PER_TASK = 4

# Approximate number of rows sampled per split when planning the partitioning.
SAMPLED_ROWS_PER_PIECE = 100

# Multiplied by the rows per task to give the broadcast size threshold: 64 MB by default.
_BROADCAST_BYTES_PER_TASK_ROW = 256
_BYTES_PER_CELL = 16

# A stream can't be sampled up front, so every key gets this fixed number of salt buckets.
_STREAM_SALTS = 16
_MAX_SEARCHED_VALUES = 1_000


def get_max_pieces(total_rows: int) -> int:
    """Return the maximum number of splits for a table. Some summaries grow quadratically with this number."""
    return min(max(math.isqrt(total_rows) // 4, _SAFE_PIECE_COUNT), MAX_PIECES)


def get_rows_per_task(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the maximum number of rows from one group that a task should process, given the table size."""
    configured_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(configured_rows, math.ceil(total_rows / get_max_pieces(total_rows)))


def get_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Return the target rows per slice of a skewed key. Slices share tasks with other keys, so they are kept smaller."""
    return math.ceil(
        max(
            get_rows_per_task(spark) / _SLICES_PER_TASK,
            total_rows / get_max_pieces(total_rows),
        )
    )


def get_task_count(spark: SparkSession, total_rows: int) -> int | None:
    """Return the task count, rounded up to a multiple of the default parallelism, or None if one task is enough.

    By default Spark sizes tasks by compressed bytes, which overloads them when rows are nearly identical.
    """
    num_tasks = total_rows / get_rows_per_task(spark, total_rows)
    parallelism = spark.sparkContext.defaultParallelism
    return math.ceil(num_tasks / parallelism) * parallelism if num_tasks > 1 else None


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], most_rows: int
) -> DataFrame:
    """Repartition by `keys` into `get_task_count` partitions, letting Spark choose the count for small inputs."""
    num_partitions = get_task_count(df.sparkSession, most_rows)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, so null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.equal_null(key, right_key) for key, right_key in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


@dataclass(frozen=True)
class SkewedKeys:
    """Keys that exceed the per-task row limit, with the number of splits each needs in `_pieces`."""

    keys: Sequence[str]
    table: DataFrame

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> SkewedKeys | None:
        """Detect skewed keys from a small sample, returning None if there are none.

        The estimated counts only affect partitioning: sampling error can make tasks slightly
        less balanced, but does not change the result.
        """
        total_rows = df.count()
        rows_per_task = get_rows_per_task(df.sparkSession, total_rows)
        if total_rows <= rows_per_task:
            return None
        fraction = min(1.0, SAMPLED_ROWS_PER_PIECE / rows_per_task)
        num_splits = (
            F.ceil(F.count("*") / (fraction * rows_per_task))
            .cast("int")
            .alias("_pieces")
        )
        skewed_df = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(*keys)
            .agg(num_splits)
            .filter(F.col("_pieces") > 1)
        )
        skewed_arrow = skewed_df.toArrow()
        return (
            cls(keys, df.sparkSession.createDataFrame(skewed_arrow, skewed_df.schema))
            if len(skewed_arrow)
            else None
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with non-skewed keys and rows with skewed keys, in that order."""
        skewed_df = F.broadcast(self.table)
        return null_safe_join(df, skewed_df, self.keys, "left_anti"), null_safe_join(
            df, skewed_df, self.keys, "left_semi"
        )

    def salted_join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join `df` to a lookup table with few rows per key, salting skewed keys to spread them across tasks.

        The salt is derived from the row's input partition ID, so it distributes even duplicate
        rows and is deterministic across task retries.
        """
        salted_df = self._salted(df, F.pmod(F.spark_partition_id(), F.col("_pieces")))
        replicated_df = self._salted(
            lookup_df, F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        )
        return null_safe_join(
            salted_df, replicated_df, [*self.keys, "_salt"], how
        ).drop("_salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        with_splits_df = null_safe_join(
            df, F.broadcast(self.table), self.keys, "left"
        ).fillna(1, "_pieces")
        return with_splits_df.withColumn("_salt", salt).drop("_pieces")


def balanced_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the skewed keys of `df`. `source` has the same keys and is cheaper to sample."""
    skewed_keys = SkewedKeys.find(df if source is None else source, keys)
    return (
        skewed_keys.salted_join(df, lookup_df, how)
        if skewed_keys
        else null_safe_join(df, lookup_df, keys, how)
    )


class LookupTable:
    """A narrow lookup table with few rows per key that can be joined to arbitrarily skewed data.

    Uses a broadcast join if the table is known or estimated to be small, and a salted join otherwise.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], most_rows: int | None = None
    ):
        """`most_rows` is an upper bound on the row count. A low bound skips size estimation for fixed-width tables."""
        rows_per_task = get_rows_per_task(df.sparkSession)
        known_small = (
            most_rows is not None
            and most_rows <= rows_per_task
            and not _variable_column_sizes(df)
        )
        self.keys = keys
        self.table = df if known_small else stage(df)
        self.is_small = (
            known_small
            or _estimate_size_in_bytes(self.table)
            <= rows_per_task * _BROADCAST_BYTES_PER_TASK_ROW
        )

    def join(
        self, df: DataFrame, how: str = "left", source: DataFrame | None = None
    ) -> DataFrame:
        """Join `df` to this table with null-safe equality. `source` has the keys of `df` and is cheaper to sample."""
        if self.is_small:
            return null_safe_join(df, F.broadcast(self.table), self.keys, how)
        if not df.isStreaming:
            return balanced_join(df, self.table, self.keys, how, source)
        salted_df = df.withColumn(
            "_salt",
            F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), _STREAM_SALTS),
        )
        replicated_df = self.table.withColumn(
            "_salt", F.explode(F.lit(list(range(_STREAM_SALTS))).cast("array<long>"))
        )
        return null_safe_join(
            salted_df, replicated_df, [*self.keys, "_salt"], how
        ).drop("_salt")

    def search(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in this table. Small key sets are pushed down for data skipping."""
        if self.is_small:
            key_col = F.col(self.keys[0])
            key_values = [
                value
                for (value,) in self.table.select(key_col).take(
                    _MAX_SEARCHED_VALUES + 1
                )
            ]
            if len(key_values) <= _MAX_SEARCHED_VALUES and None not in key_values:
                stored_df = stored_df.filter(key_col.isin(key_values))
        return self.join(stored_df, "left_semi")


def _variable_column_sizes(df: DataFrame) -> list[Column]:
    """Return byte-size expressions for string, binary and array columns. Arrays are assumed to be numeric."""
    string_sizes = [
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return string_sizes + [
        F.array_size(name) * _BYTES_PER_CELL
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]


def _estimate_size_in_bytes(df: DataFrame) -> int:
    row_count, *variable_sizes = df.agg(
        F.count("*"), *map(F.sum, _variable_column_sizes(df))
    ).collect()[0]
    return row_count * len(df.columns) * _BYTES_PER_CELL + sum(
        filter(None, variable_sizes)
    )
