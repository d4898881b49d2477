"""Statistics that compare a transaction with the whole window, and the DataFrames that combine all signals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.forensics import statistics as stats
from tillwatch.forensics.statistics import compute_customer_statistics, exceeds
from tillwatch.forensics.window import with_statistic_inputs
from tillwatch.functions.columns import flag
from tillwatch.operators.history import Statistic
from tillwatch.operators.history.estimates import estimate_past_quantiles
from tillwatch.operators.isolation_forest import isolation_score
from tillwatch.operators.mahalanobis import fit_distance
from tillwatch.operators.quantiles import compute_exact_quantiles
from tillwatch.operators.skew import LookupTable
from tillwatch.session import run_concurrently
from tillwatch.sources.folders import stage

RING_SIZE_THRESHOLD = 8
RARE_PATH_THRESHOLD = 5
ISOLATION_SCORE_THRESHOLD = 0.5
DISTANCE_FEATURES = ("amount", "balance", "account_age")
FOREST_FEATURES = (
    *DISTANCE_FEATURES,
    "stat_zscore",
    "stat_mahalanobis_score",
    "stat_txns_last_1h",
)

# Window-level percentile used as the flagging threshold for each column.
CUTOFF_PERCENTILES = {
    "ai_fraud_score": 80,
    "stat_mahalanobis_score": 99,
    "stat_behavior_entropy": 95,
}
_QUANTILE_FLAG_COLUMNS = {
    "stat_mahalanobis_score": "stat_is_maha_anomaly",
    "stat_behavior_entropy": "stat_is_high_entropy",
}
_SHARED_USER_COLUMNS = {
    "device_id": "stat_device_shared_users",
    "ip_address": "stat_ip_shared_users",
}
_PASSTHROUGH_COLUMNS = (
    "ai_fraud_score",
    "stat_mahalanobis_score",
    *DISTANCE_FEATURES,
    *_SHARED_USER_COLUMNS,
)

_DECISION_STATISTICS = (
    stats.quartile_fence,
    stats.zscore,
    stats.robust_zscore,
    stats.hourly_velocity,
    stats.poisson_burst,
    stats.odd_hour,
)
_DESCRIPTIVE_STATISTICS = (
    stats.place_in_history,
    stats.sample_size,
    stats.running_percentile,
    stats.spend_cosine,
    stats.category_entropy,
    stats.merchant_path,
    stats.benford,
)


class ScoredWindow:
    """Computes anomaly signals over a window of transactions that have an `ai_fraud_score`.

    Each signal method returns one row per transaction. Only the columns it needs, plus those listed in
    `keep`, are read and shuffled.
    """

    def __init__(self, scored_df: DataFrame, distance: Column | None = None):
        """Pass `distance` to reuse another window's Mahalanobis expression instead of fitting a new one."""
        self.rows = with_statistic_inputs(scored_df)
        self._distance = distance
        self._total_rows: int | None = None

    @property
    def total_rows(self) -> int:
        if self._total_rows is None:
            self._total_rows = self.rows.count()
        return self._total_rows

    @property
    def distance(self) -> Column:
        if self._distance is None:
            self._distance, self._total_rows = fit_distance(
                self.rows, DISTANCE_FEATURES
            )
        return self._distance

    @property
    def with_distance(self) -> DataFrame:
        """The rows with the Mahalanobis distance of their amount, balance and account age."""
        return self.rows.withColumn("stat_mahalanobis_score", self.distance)

    def statistics(self, *statistics: Statistic, keep: Sequence[str] = ()) -> DataFrame:
        """Compute the given statistics from `tillwatch.forensics.statistics`."""
        df = self.with_distance if "stat_mahalanobis_score" in keep else self.rows
        return compute_customer_statistics(df, statistics, keep, self.total_rows)

    def distance_outliers(self) -> DataFrame:
        """Compute the Mahalanobis distance and flag the top 1% of the window."""
        return self.with_distance.withColumns(
            _build_quantile_flags(self.with_distance, ["stat_mahalanobis_score"])
        )

    def erratic_customers(self) -> DataFrame:
        """Compute each customer's merchant category entropy and flag the top 5% of the window."""
        df = stage(self.statistics(stats.category_entropy))
        return df.withColumns(_build_quantile_flags(df, ["stat_behavior_entropy"]))

    def rare_paths(self) -> DataFrame:
        """Compute each merchant-to-merchant transition and its frequency in the window, flagging rare ones."""
        df = stage(self.statistics(stats.merchant_path))
        return _with_path_counts(df, _build_path_count_lookup(df), df)

    def shared_entities(self) -> DataFrame:
        """Count distinct customers per device and IP address, flagging eight or more as a fraud ring."""
        return self._with_shared_users(self.rows, self.user_counts())

    def forest_outliers(self) -> DataFrame:
        """Return the isolation forest score and anomaly flag, along with its six input features."""
        statistics = (stats.place_in_history, stats.zscore, stats.hourly_velocity)
        features_df = stage(
            self.statistics(
                *statistics, keep=["stat_mahalanobis_score", *DISTANCE_FEATURES]
            )
        )
        return features_df.withColumns(self._forest(features_df))

    def estimated_past_quartiles(self) -> DataFrame:
        """Estimate quartiles of prior amounts per distinct transaction. Exact for an account's first 1,000."""
        timeline = stats.CUSTOMER_TIMELINE
        amounts_df = self.rows.select(*timeline.keys, *timeline.order, "amount")
        quartiles = {"past_q1": 0.25, "past_median": 0.5, "past_q3": 0.75}
        estimates_df = estimate_past_quantiles(
            stage(amounts_df.distinct()), timeline, "amount", quartiles
        )
        return estimates_df.select("transaction_id", "past_rows", *quartiles)

    def deciding_signals(self, keep: Sequence[str] = ()) -> DataFrame:
        """Compute only the non-ML signals that affect the risk score and decision."""
        distance_df = self.with_distance
        quantile_cols = ["ai_fraud_score", "stat_mahalanobis_score"]
        signals_df, flags, user_lookups = run_concurrently(
            distance_df.sparkSession,
            lambda: self.statistics(
                *_DECISION_STATISTICS,
                keep=[*quantile_cols, "amount", *_SHARED_USER_COLUMNS, *keep],
            ),
            lambda: _build_quantile_flags(distance_df, quantile_cols)
            | stats.structuring_flags(),
            lambda: self.user_counts(exact_from=RING_SIZE_THRESHOLD),
        )
        return (
            self._with_shared_users(signals_df, user_lookups)
            .drop(*_SHARED_USER_COLUMNS.values())
            .withColumns(flags)
        )

    def all_signals(
        self, keep: Sequence[str] = (), isolation_forest: bool = False
    ) -> DataFrame:
        """Compute the fourteen non-ML statistics and, optionally, the isolation forest score."""
        spark = self.rows.sparkSession
        signals_df, user_lookups = run_concurrently(
            spark, lambda: stage(self.customer_signals(keep)), self.user_counts
        )
        counted_df, flags = run_concurrently(
            spark,
            lambda: self.with_counts(signals_df, signals_df, user_lookups),
            lambda: self.fitted_flags(signals_df, isolation_forest),
        )
        return counted_df.withColumns(flags)

    def customer_signals(self, keep: Sequence[str] = ()) -> DataFrame:
        """Compute the per-customer statistics, the first step of `all_signals`."""
        return self.statistics(
            *_DECISION_STATISTICS,
            *_DESCRIPTIVE_STATISTICS,
            keep=[*_PASSTHROUGH_COLUMNS, *keep],
        )

    def signals_where(
        self,
        wanted: Column,
        history_df: DataFrame,
        keep: Sequence[str],
        max_rows: int | None,
    ) -> DataFrame:
        """Compute `customer_signals` for rows matching `wanted` in a prepared `history_df` of at most `max_rows` rows."""
        df = history_df.withColumn("stat_mahalanobis_score", self.distance)
        return stats.compute_statistics_where(
            wanted,
            df,
            [*_DECISION_STATISTICS, *_DESCRIPTIVE_STATISTICS],
            [*_PASSTHROUGH_COLUMNS, *keep],
            max_rows,
        )

    def with_counts(
        self,
        df: DataFrame,
        window_df: DataFrame,
        user_lookups: Sequence[LookupTable],
        own_keys_only: bool = False,
    ) -> DataFrame:
        """Add window-level path, device and IP address counts to rows from `customer_signals`.

        `window_df` holds the paths of the whole window, and `user_lookups` are its `user_counts`. Set
        `own_keys_only` to count only the paths that appear in `df`.
        """
        path_lookup = _build_path_count_lookup(window_df, df if own_keys_only else None)
        return self._with_shared_users(
            _with_path_counts(df, path_lookup, window_df), user_lookups
        )

    def fitted_flags(
        self, window_df: DataFrame, isolation_forest: bool
    ) -> dict[str, Column]:
        """Build expressions for the remaining signals, fitted on the `customer_signals` of the whole window."""
        flags, forest_cols = run_concurrently(
            window_df.sparkSession,
            lambda: _build_quantile_flags(window_df, list(CUTOFF_PERCENTILES))
            | stats.structuring_flags(),
            lambda: self._forest(window_df) if isolation_forest else {},
        )
        return flags | forest_cols

    def user_counts(
        self, exact_from: int = 2, wanted: DataFrame | None = None
    ) -> list[LookupTable]:
        """Count distinct customers per device and per IP address, optionally only for the keys in `wanted`."""
        build_lookup = partial(
            _build_count_lookup,
            self.rows,
            F.count_distinct("customer_id"),
            exact_from,
            wanted=wanted,
        )
        return run_concurrently(
            self.rows.sparkSession,
            *(
                partial(build_lookup, *entity)
                for entity in _SHARED_USER_COLUMNS.items()
            ),
        )

    def _with_shared_users(
        self, df: DataFrame, user_lookups: Sequence[LookupTable]
    ) -> DataFrame:
        for lookup in user_lookups:
            df = _join_counts(df, lookup, self.rows)
        return df.withColumn(
            "stat_is_fraud_ring",
            flag(F.greatest(*_SHARED_USER_COLUMNS.values()) >= RING_SIZE_THRESHOLD),
        )

    def _forest(self, df: DataFrame) -> dict[str, Column]:
        score = isolation_score(
            df, FOREST_FEATURES, ["transaction_id", "past_rows"], self.total_rows
        )
        return {
            "stat_iso_score": score,
            "stat_is_iso_anomaly": flag(score > ISOLATION_SCORE_THRESHOLD),
        }


def _build_path_count_lookup(
    window_df: DataFrame, wanted: DataFrame | None = None
) -> LookupTable:
    return _build_count_lookup(
        window_df, F.count("*"), 2, "behavior_path", "path_rows", wanted
    )


def _with_path_counts(
    df: DataFrame, path_lookup: LookupTable, window_df: DataFrame
) -> DataFrame:
    counted_df = _join_counts(df, path_lookup, window_df)
    return counted_df.withColumn(
        "stat_is_rare_behavior_path", flag(F.col("path_rows") < RARE_PATH_THRESHOLD)
    )


def _build_count_lookup(
    source: DataFrame,
    count: Column,
    exact_from: int,
    key: str,
    name: str,
    wanted: DataFrame | None,
) -> LookupTable:
    """Build a lookup of keys with a count of at least `exact_from`, which usually keeps it small enough to broadcast.

    If `wanted` is given, only its keys are counted.
    """
    if wanted is not None:
        source = LookupTable(wanted.select(key).dropna().distinct(), [key]).join(
            source, "left_semi"
        )
    counts_df = source.filter(F.isnotnull(key)).groupBy(key).agg(count.alias(name))
    return LookupTable(counts_df.filter(F.col(name) >= exact_from), [key])


def _join_counts(df: DataFrame, counts: LookupTable, source: DataFrame) -> DataFrame:
    """Join the count for each row's key. Unmatched keys default to 1, and null keys get a null count."""
    join_key, count_col = counts.table.columns
    return counts.join(df, source=source).withColumn(
        count_col, F.when(F.isnotnull(join_key), F.coalesce(count_col, F.lit(1)))
    )


def _build_quantile_flags(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Build expressions that flag high values, using each column's exact cutoff percentile in `df`."""
    flags = {}
    for (column, _), quantile in compute_exact_quantiles(
        df, {name: [CUTOFF_PERCENTILES[name]] for name in columns}
    ).items():
        if column in _QUANTILE_FLAG_COLUMNS:
            flags[_QUANTILE_FLAG_COLUMNS[column]] = flag(
                exceeds(F.col(column), F.lit(quantile))
            )
        else:
            flags["has_top_score"] = F.col(column) >= F.lit(quantile)
    return flags
