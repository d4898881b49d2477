"""Streaming job that blocks, challenges or clears each scored transaction on arrival.

The output table also stores the input columns that later loads need as history, so a single atomic append writes
both a load's decisions and its contribution to the sliding window. The table is append-only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.forensics.decision import DECISION_COLUMNS, with_decision, with_reason
from tillwatch.forensics.signals import ScoredWindow
from tillwatch.forensics.window import FORENSIC_INPUTS, with_statistic_inputs
from tillwatch.functions import clock
from tillwatch.functions.columns import bigint_literal
from tillwatch.model.dataset import WINDOW, TimeSplit
from tillwatch.operators.skew import LookupTable
from tillwatch.session import run_concurrently
from tillwatch.sources.folders import ManifestLog, stage
from tillwatch.sources.tables import DatePartitionedTable
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.job import StreamJob

_INPUT_COLUMNS = (*FORENSIC_INPUTS, "ingested_at")
LIVE_DECISIONS = StructType(
    schemas.select_fields(schemas.PUBLISHED, *_INPUT_COLUMNS, *DECISION_COLUMNS).fields
    + schemas.select_fields(
        schemas.SIGNALS, "stat_zscore", "stat_txns_last_1h", "stat_behavior_entropy"
    ).fields
    + schemas.fields(schemas.TEXT, "behavior_path")
    + schemas.fields(schemas.WHOLE, "past_rows load_number")
)


def build_live_decisions_job(
    scored_df: DataFrame, warehouse: Warehouse, refit_threshold: float = 0.01
) -> StreamJob:
    """Build a job that computes decisions for each load from all fifteen statistics.

    Each load is evaluated against itself and earlier loads, and must not be split across micro-batches.

    The window covers the 15 days up to the latest transaction received, and only its date partitions are read. Only
    rows that share a customer, device, IP address or merchant path with the load are shuffled, and the statistics
    based on these keys are always up to date. A late row that falls before the window is scored against it as a
    customer with no history, and does not affect any other row.

    Window-level statistics (covariance, percentiles and the isolation forest) are refitted once the fraction of the
    window that has changed, by row count or by time, exceeds `refit_threshold`. Use 0 to refit on every load.
    """
    if refit_threshold < 0:
        raise ValueError("refit_after must not be negative")
    sink = warehouse.dated_table("live_decisions", LIVE_DECISIONS)
    return StreamJob(
        scored_df.select(*_INPUT_COLUMNS),
        sink,
        _SlidingWindowScorer(sink, refit_threshold).decide,
        load_by_load=True,
    )


class _FitMetadata(NamedTuple):
    """Load number, window start and window row count at the time of a window-level fit."""

    load_number: int
    cutoff: int
    rows: int


class _FittedExpressions(NamedTuple):
    """Distance and flag expressions produced by a fit."""

    fit: _FitMetadata
    distance: Column
    flags: dict[str, Column]


class _SlidingWindowScorer:
    """Scores loads sequentially. Fit metadata is logged alongside the table so a restarted job can rebuild the fit."""

    def __init__(self, sink: DatePartitionedTable, refit_threshold: float):
        self._sink = sink
        self._refit_after = refit_threshold
        self._fits = ManifestLog(sink.spark, sink.derived_path("fits"))
        self._held: _FittedExpressions | None = None

    def decide(self, load_df: DataFrame, load_number: int) -> DataFrame:
        incoming_df = load_df.withColumn("load_number", bigint_literal(load_number))
        is_new = F.col("load_number").eqNullSafe(load_number)
        cutoff = TimeSplit.before_last_window(
            _union_by_name(incoming_df, self._sink.read_last(0))
        ).cutoff
        split = TimeSplit(
            _union_by_name(incoming_df, self._sink.read_last(WINDOW)), cutoff
        )
        reusable_fit = self._standing_yardsticks(split, load_number)
        window = ScoredWindow(
            split.recent, reusable_fit.distance if reusable_fit else None
        )

        def compute_signals() -> DataFrame:
            customer_lookup, _ = run_concurrently(
                load_df.sparkSession,
                lambda: LookupTable(
                    with_statistic_inputs(incoming_df).select("group_key").distinct(),
                    ["group_key"],
                ),
                lambda: window.distance,
            )
            # Customer keys never start with a space, so this key cannot collide with one.
            synthetic_key = F.concat(F.lit(" "), "transaction_id")
            late_df = with_statistic_inputs(
                incoming_df.filter(~split.is_recent)
            ).withColumn("group_key", synthetic_key)
            history_df = _union_by_name(
                customer_lookup.join(window.rows, "left_semi"), late_df
            )
            # A large load touches most of the window, whose row count comes from file footers without a scan.
            max_rows = None if reusable_fit else split.rows.count()
            return stage(
                window.signals_where(
                    is_new, history_df, [*_INPUT_COLUMNS, "load_number"], max_rows
                )
            )

        signals_df, user_counts = run_concurrently(
            load_df.sparkSession,
            compute_signals,
            lambda: window.user_counts(wanted=incoming_df),
        )
        full_window_df = _union_by_name(
            signals_df.filter(split.is_recent), window.with_distance.filter(~is_new)
        )

        def refit() -> _FittedExpressions:
            fit = _FitMetadata(load_number, cutoff, window.total_rows)
            self._fits.add(fit._asdict())
            return _FittedExpressions(
                fit,
                window.distance,
                window.fitted_flags(full_window_df, isolation_forest=True),
            )

        with_counts_df, self._held = run_concurrently(
            load_df.sparkSession,
            lambda: window.with_counts(
                signals_df, full_window_df, user_counts, own_keys_only=True
            ),
            lambda: reusable_fit or refit(),
        )
        return with_reason(with_decision(with_counts_df.withColumns(self._held.flags)))

    def _standing_yardsticks(
        self, split: TimeSplit, load_number: int
    ) -> _FittedExpressions | None:
        """Return the expressions fitted by an earlier load, or None if there are none or they are stale."""
        fit = _FitMetadata(**entry) if (entry := self._fits.latest()) else None
        if (
            fit is None
            or fit.load_number >= load_number
            or split.cutoff - fit.cutoff > self._refit_after * WINDOW
        ):
            return None
        if (
            split.rows.filter(F.col("load_number") > fit.load_number).count()
            > self._refit_after * fit.rows
        ):
            return None
        return self._held if self._held and self._held.fit == fit else self._repeat(fit)

    def _repeat(self, fit: _FitMetadata) -> _FittedExpressions:
        """Rebuild a logged fit from the stored rows that were in the window at the time."""
        stored_df = self._sink.read(
            range(fit.cutoff // clock.DAY, (fit.cutoff + WINDOW) // clock.DAY + 1)
        )
        window = ScoredWindow(
            TimeSplit(stored_df, fit.cutoff).recent.filter(
                F.col("load_number") <= fit.load_number
            )
        )
        return _FittedExpressions(
            fit,
            window.distance,
            window.fitted_flags(window.with_distance, isolation_forest=True),
        )


def _union_by_name(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return left_df.unionByName(right_df, allowMissingColumns=True)
