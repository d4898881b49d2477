"""Full rebuilds and incremental appends for the gold mart.

An incremental run computes features for the rows loaded after its cursor, using a two-day lookback
over earlier loads. Multiple incremental runs can be computed in a single job.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import clock
from tillwatch.functions.columns import alias_columns
from tillwatch.medallion.arrivals import with_features_on_arrival
from tillwatch.medallion.features import (
    HISTORY_FEATURES,
    HISTORY_INPUTS,
    with_history_features,
    with_row_features,
)
from tillwatch.medallion.loads import LoadTimes
from tillwatch.medallion.memory import LoadHistory
from tillwatch.medallion.rules import Watchlists, with_rule_verdict
from tillwatch.operators.history import Visibility
from tillwatch.operators.skew import LookupTable
from tillwatch.operators.wide_rows import WideRows
from tillwatch.sources.folders import stage
from tillwatch.sources.tables import DatePartitionedTable

LOOKBACK = 2 * clock.DAY
_MAX_LOOKBACK_DATES = LOOKBACK // clock.DAY + 1
# A row appears in its own run's period, and as lookback context in at most two others.
_MAX_COPIES = 3


def rebuild_gold(
    silver_df: DataFrame, watchlists: Watchlists, gold: DatePartitionedTable
) -> DataFrame:
    """Overwrite the gold mart with features computed over all of silver, and return the written rows."""
    wide_rows = _apply_screening_rules(silver_df, watchlists, gold)
    return gold.replace(
        _assemble_gold_rows(
            wide_rows,
            with_history_features(wide_rows.narrow, most_rows=wide_rows.count),
        ),
        gathered=True,
    )


def append_gold(
    silver_df: DataFrame,
    watchlists: Watchlists,
    gold: DatePartitionedTable,
    run_times: Sequence[int] = (),
) -> DataFrame:
    """Append the silver rows loaded after the gold cursor, and return the written rows.

    By default, all new loads are processed as one run. If `run_times` is given, the result matches
    separate runs at those times, each processing the rows loaded by then.
    """
    cursor = gold.cursor()
    pending_df = _filter_loaded_after(silver_df, cursor)
    boundaries = _get_run_boundaries(pending_df, cursor, run_times)
    if not boundaries:
        gold.create_if_missing()
        return gold.no_rows()

    lookback_df = _filter_loaded_after(silver_df, boundaries[0] - LOOKBACK)
    if len(boundaries) == 2:
        wide_rows = _apply_screening_rules(
            _filter_loaded_after(silver_df, boundaries[0]), watchlists, gold
        )
        context_df = lookback_df.filter(
            F.col("ingested_at") <= clock.timestamp_literal(boundaries[0])
        ).select(*HISTORY_INPUTS)
        combined_df = wide_rows.narrow.unionByName(context_df, allowMissingColumns=True)
        features_df = _filter_loaded_after(with_history_features(combined_df), cursor)
    else:
        wide_rows = _apply_screening_rules(pending_df, watchlists, gold)
        runs_df = gold.spark.createDataFrame(
            pa.table({"_cursor": boundaries[:-1], "_last_load": boundaries[1:]})
        )
        run_number = _count_before_load(boundaries)
        target_df = wide_rows.narrow.withColumns(
            {
                "_cursor": F.lit(boundaries)[run_number - 1],
                "_last_load": F.lit(boundaries)[run_number],
            }
        )
        features_df = _with_features_per_run(
            target_df, lookback_df, runs_df, len(boundaries) - 1
        )
    return gold.append(_assemble_gold_rows(wide_rows, features_df), gathered=True)


def get_lookback_start(gold: DatePartitionedTable) -> int | None:
    """Return the load time after which `append_gold` needs silver rows, or None if it needs all of them."""
    cursor = gold.cursor()
    return None if cursor is None else cursor - LOOKBACK


def append_gold_with_full_history(
    silver: DatePartitionedTable, watchlists: Watchlists, gold: DatePartitionedTable
) -> DataFrame:
    """Append like `append_gold`, but compute each new row's features over its own load and all earlier ones.

    This requires maintaining a digest of silver's compacted loads. In return, device counts and the
    features of late-arriving rows are not undercounted relative to the classifier's training data.
    """
    cursor = gold.cursor()
    wide_rows = _apply_screening_rules(
        _filter_loaded_after(silver.read_recent(cursor), cursor), watchlists, gold
    )
    return gold.append(
        _assemble_gold_rows(
            wide_rows,
            with_features_on_arrival(wide_rows.narrow, LoadHistory(silver, cursor)),
        ),
        gathered=True,
    )


def with_features_per_load(silver_df: DataFrame) -> DataFrame:
    """Add the history features that an incremental run after every load would have stored."""
    load_times = LoadTimes(silver_df)
    load_time = F.col("loaded")
    run_cols = alias_columns(
        ingested_at=F.timestamp_micros(load_time),
        _cursor=F.coalesce("previous", load_time - 1),
        _last_load=load_time,
    )
    runs_df = stage(load_times.in_sequence().select(run_cols))
    return _with_features_per_run(
        LookupTable(runs_df, ["ingested_at"], load_times.count).join(silver_df),
        silver_df,
        runs_df,
        load_times.count,
    )


def _filter_loaded_after(df: DataFrame, cursor: int | None) -> DataFrame:
    return (
        df
        if cursor is None
        else df.filter(F.col("ingested_at") > clock.timestamp_literal(cursor))
    )


def _count_before_load(timestamps: Sequence[int]) -> Column:
    """Count the timestamps earlier than the row's load time. Intended for short lists."""
    return F.size(
        F.filter(F.lit(list(timestamps)), lambda ts: ts < F.unix_micros("ingested_at"))
    )


def _get_run_boundaries(
    pending_df: DataFrame, cursor: int | None, run_times: Sequence[int]
) -> list[int]:
    """Return the starting cursor, then each non-empty run's last load time, or [] if all runs are empty."""
    load_time = F.unix_micros("ingested_at")
    grouped_by_run = pending_df.filter(load_time.isNotNull()).groupBy(
        _count_before_load(run_times)
    )
    load_ranges = sorted(
        grouped_by_run.agg(
            *alias_columns(first=F.min(load_time), last=F.max(load_time))
        ).collect()
    )
    if not load_ranges:
        return []
    return [
        load_ranges[0].first - 1 if cursor is None else cursor,
        *(load_range.last for load_range in load_ranges),
    ]


def _with_features_per_run(
    target_df: DataFrame, lookback_df: DataFrame, runs_df: DataFrame, run_count: int
) -> DataFrame:
    """Add history features to rows tagged with their run's `_cursor` and `_last_load`.

    Runs that end in the same two-day period are computed together, with each row restricted to the
    loads visible to its own run, so frequent runs replicate a row no more than daily runs do. Context
    rows are matched to periods with an equi-join on the load day, which avoids a range join.
    """
    load_time = F.unix_micros("ingested_at")
    cursor = F.col("_cursor")
    last_load = F.col("_last_load")
    period = last_load - F.pmod(last_load, LOOKBACK)
    lookback_start = cursor - LOOKBACK + 1

    lookback_days = F.sequence(
        *(
            clock.epoch_day(F.timestamp_micros(bound))
            for bound in (lookback_start, cursor)
        )
    )
    periods_df = runs_df.groupBy(period.alias("_period")).agg(
        F.min(cursor).alias("_cursor")
    )
    periods_by_day = LookupTable(
        periods_df.withColumn("_day", F.explode(lookback_days)),
        ["_day"],
        _MAX_LOOKBACK_DATES * run_count,
    )
    dated_df = lookback_df.select(
        *HISTORY_INPUTS, clock.epoch_day("ingested_at").alias("_day")
    )
    context_df = (
        periods_by_day.join(dated_df, "inner")
        .filter(load_time.between(lookback_start, cursor))
        .drop("_day", "_cursor")
    )

    visibility_cols = {
        "_loaded": load_time,
        "_oldest": lookback_start,
        "_newest": last_load,
    }
    combined_df = (
        target_df.withColumn("_period", period)
        .unionByName(context_df, allowMissingColumns=True)
        .withColumns(
            {name: ts - F.col("_period") for name, ts in visibility_cols.items()}
        )
        .drop("_cursor", "_last_load")
    )
    max_rows = _MAX_COPIES * lookback_df.count()
    features_df = with_history_features(
        combined_df,
        scope=["_period"],
        visibility=Visibility(*visibility_cols),
        most_rows=max_rows,
    )
    return features_df.filter(F.isnotnull("_newest")).drop("_period", *visibility_cols)


def _apply_screening_rules(
    silver_df: DataFrame, watchlists: Watchlists, gold: DatePartitionedTable
) -> WideRows:
    """Add rule verdicts, and wrap the result so that history features shuffle only their input columns."""
    return WideRows(
        with_rule_verdict(silver_df, watchlists),
        HISTORY_INPUTS,
        clock.epoch_day(gold.dated_by),
    )


def _assemble_gold_rows(wide_rows: WideRows, features_df: DataFrame) -> DataFrame:
    """Build gold rows, partitioned by date. Row features are added last to keep them out of the shuffles."""
    return with_row_features(wide_rows.with_columns(features_df, HISTORY_FEATURES))
