"""Row-level features and customer and device history features for silver rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import clock
from tillwatch.operators.history import (
    CountUpTo,
    Previous,
    RecentMean,
    Statistic,
    Timeline,
    Visibility,
    prepare_statistics,
    uses,
)
from tillwatch.session import run_concurrently

HIGH_RISK_COUNTRIES = ("RU", "CH")
NEW_ACCOUNT_MINUTES = 3 * 24 * 60
RECENT_TRANSACTIONS = 10

HISTORY_INPUTS = (
    "transaction_id",
    "ingested_at",
    "customer_id",
    "device_id",
    "transaction_timestamp",
    "amount_clean",
)
HISTORY_FEATURES = (
    "velocity_1h",
    "velocity_24h",
    "time_since_last_txn",
    "avg_amount_deviation",
    "device_risk_score",
)

# Rows with a null timestamp share an epoch second far earlier than any real one. They therefore count
# each other, fall outside every real hourly and daily window, and sort first in the history.
NULL_TIME_SENTINEL = -(10**14)
CUSTOMER_TIMELINE = Timeline(
    ["customer_id"], ["_second", "transaction_timestamp", "transaction_id"]
)
DEVICE_TIMELINE = Timeline(["device_id"], ["_second", "_tie"])


def row_features() -> dict[str, Column]:
    """Return the row-level feature expressions. Each is null if any of its inputs is null."""
    amount = F.col("amount_clean")
    timestamp = F.col("transaction_timestamp")
    account_age = clock.minutes_between("account_creation_date", timestamp)
    return {
        "account_age_minutes": account_age,
        "hour_of_day": clock.hour_of_day(timestamp),
        "day_of_week": clock.day_of_week(timestamp),
        "amount_to_balance_ratio": F.try_divide(amount, "balance_clean"),
        "log_amount": F.when(amount < 1, 0.0).otherwise(F.log(amount)),
        "zip_mismatch": (F.col("billing_zip") != F.col("shipping_zip")).cast("long"),
        "is_high_risk_country": F.col("merchant_country")
        .isin(*HIGH_RISK_COUNTRIES)
        .cast("long"),
        "is_fresh_account": (account_age < NEW_ACCOUNT_MINUTES).cast("long"),
    }


def with_row_features(silver_df: DataFrame) -> DataFrame:
    """Add `row_features`. Supports both batch and streaming DataFrames."""
    return silver_df.withColumns(row_features())


# Window bounds are inclusive, so the count of rows before a window stops one second earlier.
@uses(
    CountUpTo(),
    CountUpTo(clock.SECONDS_PER_HOUR + 1),
    CountUpTo(clock.SECONDS_PER_DAY + 1),
)
def velocity(
    so_far: Column, before_the_hour: Column, before_the_day: Column
) -> dict[str, Column]:
    """Count the customer's other transactions in the 1-hour and 24-hour windows ending at this row's second."""
    return {
        "velocity_1h": so_far - before_the_hour - 1,
        "velocity_24h": so_far - before_the_day - 1,
    }


@uses(
    Previous("transaction_timestamp"), RecentMean("amount_clean", RECENT_TRANSACTIONS)
)
def recent_behaviour(previous_time: Column, usual_amount: Column) -> dict[str, Column]:
    """Compute the minutes since the customer's previous transaction, and the amount's ratio to its rolling mean."""
    return {
        "time_since_last_txn": clock.minutes_between(
            previous_time, "transaction_timestamp"
        ),
        "avg_amount_deviation": F.try_divide("amount_clean", usual_amount),
    }


@uses(CountUpTo())
def device_use(so_far: Column) -> dict[str, Column]:
    """Count the device's other transactions up to this row's second. Null device ids count as one device."""
    return {"device_risk_score": so_far - 1}


def with_epoch_second(silver_df: DataFrame) -> DataFrame:
    """Add `_second`, the event time in epoch seconds that orders both timelines."""
    return silver_df.withColumn(
        "_second",
        F.coalesce(F.unix_seconds("transaction_timestamp"), F.lit(NULL_TIME_SENTINEL)),
    )


def with_tiebreaker(silver_df: DataFrame) -> DataFrame:
    """Add `_tie`, a hash for splitting skewed (device, second) groups. It affects no count and is smaller than the id."""
    return silver_df.withColumn("_tie", F.hash("transaction_id"))


def with_history_features(
    silver_df: DataFrame,
    of_customer: Sequence[Statistic] = (velocity, recent_behaviour),
    of_device: Sequence[Statistic] = (device_use,),
    scope: Sequence[str] = (),
    visibility: Visibility | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Add history features, with one shuffle by customer and one by device.

    A row's history includes only rows that match on the `scope` columns and are allowed by `visibility`.
    Pass `most_rows`, an upper bound on the row count, to avoid a `count()` action.
    """
    most_rows = silver_df.count() if most_rows is None else most_rows
    df = with_epoch_second(silver_df)
    prepare_tasks = []
    for timeline, statistics in (
        (CUSTOMER_TIMELINE, of_customer),
        (DEVICE_TIMELINE, of_device),
    ):
        if statistics:
            scoped_timeline = replace(
                timeline, keys=[*timeline.keys, *scope], visibility=visibility
            )
            prepare_tasks.append(
                partial(
                    prepare_statistics,
                    with_tiebreaker(df),
                    scoped_timeline,
                    statistics,
                    most_rows,
                )
            )
    for add_statistics in run_concurrently(silver_df.sparkSession, *prepare_tasks):
        df = add_statistics(with_tiebreaker(df)).drop("_tie")
    return df.drop("_second")
