"""UTC date and time functions that use epoch offsets to stay independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName, bigint_literal

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Durations in microseconds, the unit this library uses for timestamps outside DataFrames.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = SECONDS_PER_HOUR * SECOND
DAY = SECONDS_PER_DAY * SECOND

_EPOCH = datetime(1970, 1, 1)


def epoch_hour(time: ColumnOrName) -> Column:
    return F.floor(F.unix_seconds(time) / SECONDS_PER_HOUR)


def epoch_day(time: ColumnOrName) -> Column:
    return F.floor(F.unix_seconds(time) / SECONDS_PER_DAY)


def hour_of_day(time: ColumnOrName) -> Column:
    return F.pmod(epoch_hour(time), 24)


def day_of_week(time: ColumnOrName) -> Column:
    """Return the UTC day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(utc_date(time)).cast("long")


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(epoch_day(time).cast("int"))


def start_of_hour(time: ColumnOrName) -> Column:
    return F.timestamp_seconds(epoch_hour(time) * SECONDS_PER_HOUR)


def whole_periods(duration_micros: Column, period_micros: int) -> Column:
    """Return the number of whole periods in a duration, truncated toward zero."""
    return F.call_function("div", duration_micros, F.lit(period_micros))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed minutes from `start` to `end`, truncated toward zero."""
    return whole_periods(F.unix_micros(end) - F.unix_micros(start), MINUTE)


def timestamp_literal(micros: int | None) -> Column:
    """Return a nullable timestamp literal. Filters comparing a column with it are pushed down to the Parquet scan."""
    return F.timestamp_micros(bigint_literal(micros))


def get_max_timestamp_micros(df: DataFrame, time: ColumnOrName) -> int | None:
    """Return the maximum of a timestamp column in epoch microseconds, or None if it has no values."""
    return df.agg(F.unix_micros(F.max(time))).collect()[0][0]


def format_timestamp(micros: int) -> str:
    """An instant written as the loader stamps it, such as `2025-04-07 09:05:03`."""
    return (_EPOCH + timedelta(microseconds=micros)).isoformat(
        sep=" ", timespec="seconds"
    )
