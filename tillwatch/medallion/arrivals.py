"""Point-in-time history features for incoming rows, using all data up to their own load with no lookback limit."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import SECONDS_PER_DAY
from tillwatch.functions.columns import alias_columns
from tillwatch.medallion import features
from tillwatch.medallion.features import (
    NULL_TIME_SENTINEL,
    with_epoch_second,
    with_tiebreaker,
)
from tillwatch.medallion.loads import LoadTimes
from tillwatch.medallion.memory import (
    LoadHistory,
    to_digest_rows,
    get_recent_transactions,
)
from tillwatch.operators.history import (
    Statistic,
    Timeline,
    Visibility,
    prepare_statistics,
)
from tillwatch.operators.skew import LookupTable
from tillwatch.session import run_concurrently
from tillwatch.sources.folders import stage

_Transform = Callable[[DataFrame], DataFrame]

# Historical rows are assigned to load 0, and incoming loads are numbered from 1.
_UP_TO_OWN_LOAD = Visibility("_load", oldest=None, newest="_load")
_CUSTOMER = replace(features.CUSTOMER_TIMELINE, visibility=_UP_TO_OWN_LOAD)
_DEVICE = replace(features.DEVICE_TIMELINE, visibility=_UP_TO_OWN_LOAD, weight="_uses")

# Each slice of a skewed key receives a few rows per load, so this limit bounds task size.
MAX_LOADS_PER_BATCH = 10_000


def with_features_on_arrival(
    incoming_df: DataFrame,
    history: LoadHistory | None = None,
    loads_at_once: int = MAX_LOADS_PER_BATCH,
) -> DataFrame:
    """Add history features to one or more complete loads, all of which must be later than those in `history`.

    Each row's features use its own load and all earlier loads, so the result doesn't depend on batching.
    """
    if history:
        history.settle()
    loads = LoadTimes(incoming_df)
    load_number = F.col("_load")
    load_numbers_df = loads.in_sequence().select(
        *alias_columns(
            ingested_at=F.timestamp_micros("loaded"), _load=F.col("number") + 1
        )
    )
    numbered_df = LookupTable(load_numbers_df, ["ingested_at"], loads.count).join(
        incoming_df
    )

    batch_results = []
    for offset in range(0, max(loads.count, 1), loads_at_once):
        batch_df = numbered_df.withColumn("_load", load_number - offset).filter(
            load_number.between(1, loads_at_once)
        )
        batch_results.append(
            _with_features(
                with_epoch_second(batch_df),
                history,
                (
                    to_digest_rows(numbered_df.filter(load_number <= offset))
                    if offset
                    else None
                ),
            )
        )
    return reduce(DataFrame.unionByName, batch_results).select(
        *incoming_df.columns, *features.HISTORY_FEATURES
    )


def _with_features(
    batch_df: DataFrame, history: LoadHistory | None, prior_batches_df: DataFrame | None
) -> DataFrame:
    """Fetch customer and device history concurrently, then add their features to the batch sequentially."""
    batch_df = batch_df.withColumn("_uses", F.lit(1))

    def prepare_transform(
        timeline: Timeline, statistics: Sequence[Statistic], compact_history: _Transform
    ) -> _Transform:
        history_df = None
        if history or prior_batches_df is not None:
            start_time = F.min(F.nullif("_second", F.lit(NULL_TIME_SENTINEL))).alias(
                "_from"
            )
            start_times = LookupTable(
                batch_df.groupBy(*timeline.keys).agg(start_time), timeline.keys
            )
            history_parts = [history.recall(start_times)] if history else []
            history_parts += (
                []
                if prior_batches_df is None
                else [start_times.join(prior_batches_df, "inner")]
            )
            history_df = stage(
                compact_history(
                    reduce(DataFrame.unionByName, history_parts)
                ).withColumn("_load", F.lit(0))
            )

        def union_history(df: DataFrame) -> DataFrame:
            df = with_tiebreaker(df)
            return (
                df
                if history_df is None
                else df.unionByName(history_df, allowMissingColumns=True)
            )

        add_statistics = prepare_statistics(
            union_history(batch_df), timeline, statistics
        )
        return (
            lambda df: add_statistics(union_history(df))
            .filter(F.col("_load") > 0)
            .drop("_tie")
        )

    add_customer_features, add_device_features = run_concurrently(
        batch_df.sparkSession,
        lambda: prepare_transform(
            _CUSTOMER,
            [features.velocity, features.recent_behaviour],
            _compact_customer_history,
        ),
        lambda: prepare_transform(
            _DEVICE, [features.device_use], _compact_device_history
        ),
    )
    return add_device_features(add_customer_features(batch_df))


def _compact_customer_history(touched: DataFrame) -> DataFrame:
    """Trim rows over a day older than a customer's first new row to the latest few, as only those affect features."""
    epoch_second = F.col("_second")
    is_recent_or_undated = (epoch_second == NULL_TIME_SENTINEL) | (
        epoch_second >= F.col("_from") - SECONDS_PER_DAY
    )
    return (
        touched.filter(is_recent_or_undated)
        .unionByName(get_recent_transactions(touched.filter(~is_recent_or_undated)))
        .drop("_from")
    )


def _compact_device_history(touched: DataFrame) -> DataFrame:
    """Aggregate all uses before a device's first new row into one weighted row, as they contribute equally."""
    clamped_second = F.when(
        F.col("_second") == NULL_TIME_SENTINEL, NULL_TIME_SENTINEL
    ).otherwise(F.greatest("_second", "_from"))
    return touched.groupBy("device_id", clamped_second.alias("_second")).agg(
        F.sum("_uses").alias("_uses")
    )
