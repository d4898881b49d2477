"""Classifier feature definitions and the fit, validation and holdout splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import clock
from tillwatch.medallion.features import (
    HISTORY_FEATURES,
    with_history_features,
    with_row_features,
)
from tillwatch.sources.folders import stage

# Duration of both the holdout period and the scoring and decision window.
WINDOW = 15 * clock.DAY

TEXT_FEATURES = (
    "currency_code",
    "transaction_type",
    "merchant_category_code",
    "merchant_country",
    "card_network",
    "card_type",
    "channel",
    "entry_mode",
)
BASELINE_FEATURES = (
    "amount_clean",
    "balance_clean",
    *TEXT_FEATURES,
    "account_age_minutes",
    "amount_to_balance_ratio",
    "hour_of_day",
    "day_of_week",
    "zip_mismatch",
    "is_fresh_account",
)
FEATURES = (*BASELINE_FEATURES, *HISTORY_FEATURES)
_REQUIRED_COLUMNS = ("transaction_id", "transaction_timestamp", "is_fraud", *FEATURES)

VALIDATION_MODULUS = 5


def build_feature_rows(
    silver_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the gold columns the classifier needs over the full silver table, retaining `extra_columns`."""
    return with_row_features(with_history_features(silver_df)).select(
        *dict.fromkeys([*_REQUIRED_COLUMNS, *extra_columns])
    )


def is_validation() -> Column:
    """Flag one in five transactions by ID hash, so the split is deterministic and keeps duplicates together."""
    return F.pmod(F.xxhash64("transaction_id"), VALIDATION_MODULUS) == 0


class TrainingCounts(NamedTuple):
    rows: int
    frauds: int
    validation_rows: int

    @property
    def can_teach(self) -> bool:
        """Whether training is possible: both classes are present and some rows remain for fitting."""
        return 0 < self.frauds < self.rows and self.validation_rows < self.rows


@dataclass(frozen=True)
class TimeSplit:
    """Time-based split: train on rows before `cutoff` and evaluate on rows from `cutoff` to the optional `end`.

    Both bounds are in epoch microseconds.
    """

    rows: DataFrame
    cutoff: int | None
    end: int | None = None

    @classmethod
    def before_last_window(cls, df: DataFrame) -> TimeSplit:
        """Hold out the last window. If no row has a timestamp, the cutoff is None and both sets are empty."""
        max_timestamp = clock.get_max_timestamp_micros(df, "transaction_timestamp")
        return cls(df, None if max_timestamp is None else max_timestamp - WINDOW)

    def earlier(self, num_windows: int) -> TimeSplit:
        """Shift the split back by `num_windows`, limiting its holdout to a single window."""
        if not num_windows or self.cutoff is None:
            return self
        cutoff = self.cutoff - num_windows * WINDOW
        return TimeSplit(self.rows, cutoff, cutoff + WINDOW)

    @property
    def is_recent(self) -> Column:
        timestamp = F.col("transaction_timestamp")
        from_cutoff = timestamp >= clock.timestamp_literal(self.cutoff)
        return (
            from_cutoff
            if self.end is None
            else from_cutoff & (timestamp < clock.timestamp_literal(self.end))
        )

    @property
    def is_training(self) -> Column:
        is_complete = (
            F.col("is_fraud").isin(0, 1)
            & F.isnotnull("amount_clean")
            & F.isnotnull("balance_clean")
        )
        return (
            F.col("transaction_timestamp") < clock.timestamp_literal(self.cutoff)
        ) & is_complete

    @property
    def recent(self) -> DataFrame:
        return self.rows.filter(self.is_recent)

    @property
    def training(self) -> DataFrame:
        """The complete, labelled rows before the cutoff, covering both the fit and validation sets."""
        return self.rows.filter(self.is_training)

    @cached_property
    def counts(self) -> TrainingCounts:
        count_aggs = (
            F.count("*"),
            F.count_if(F.col("is_fraud") == 1),
            F.count_if(is_validation()),
        )
        return TrainingCounts(*self.training.agg(*count_aggs).collect()[0])

    @property
    def class_weight(self) -> Column:
        """Balanced class weight for a training row, giving each class half of the total weight."""
        row_count, fraud_count, _ = self.counts
        return F.try_divide(
            F.lit(row_count / 2),
            F.when(F.col("is_fraud") == 1, fraud_count).otherwise(
                row_count - fraud_count
            ),
        )


def split_features(
    silver_df: DataFrame, extra_columns: Sequence[str] = ()
) -> TimeSplit:
    """Compute and stage the classifier's features, holding out the last window."""
    return TimeSplit.before_last_window(
        stage(build_feature_rows(silver_df, extra_columns))
    )


def split_gold(gold_df: DataFrame) -> TimeSplit:
    """Stage the precomputed features from the gold table, holding out the last window."""
    return TimeSplit.before_last_window(stage(gold_df.select(*_REQUIRED_COLUMNS)))


def build_training_table(silver_df: DataFrame) -> DataFrame:
    """Return the training rows before the holdout, with their features and class weights."""
    split = TimeSplit.before_last_window(silver_df)
    training_df = build_feature_rows(silver_df).filter(split.is_training)
    return training_df.drop("transaction_timestamp").withColumn(
        "class_weight", split.class_weight
    )


def assign_splits(silver_df: DataFrame) -> DataFrame:
    """Assign each transaction to 'fit', 'validation', 'holdout' or 'excluded'."""
    split = TimeSplit.before_last_window(silver_df)
    training_subset = F.when(is_validation(), "validation").otherwise("fit")
    subset = (
        F.when(split.is_recent, "holdout")
        .when(split.is_training, training_subset)
        .otherwise("excluded")
    )
    return silver_df.select(
        "transaction_id", "is_fraud", subset.alias("side")
    ).distinct()
