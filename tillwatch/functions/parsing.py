"""Lenient parsers for raw strings. Malformed input returns null instead of failing the job."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName, as_column


class TimestampFormat(NamedTuple):
    """A regex matching a timestamp format, plus the datetime pattern to use if a plain cast can't parse it."""

    shape: str
    pattern: str | None = None

    def read(self, text: Column) -> Column:
        """Parse a string in this format as a UTC timestamp. Checking the regex first avoids an exception per mismatch."""
        utc_text = F.concat(text, F.lit("Z"))
        timestamp = (
            F.try_to_timestamp(utc_text, F.lit(f"{self.pattern}X"))
            if self.pattern
            else utc_text.try_cast("timestamp")
        )
        return F.when(_matches_pattern(text, self.shape), timestamp)


_YEAR_PATTERN = r"(?!0000)\d{4}"

# 2025-04-07 09:05:03
STANDARD_FORMAT = TimestampFormat(rf"{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d")
# 04/07/2025 09:05
MONTH_FIRST_FORMAT = TimestampFormat(
    rf"\d\d/\d\d/{_YEAR_PATTERN} \d\d:\d\d", "MM/dd/yyyy HH:mm"
)
# 07-Apr-2025 09:05 PM
TWELVE_HOUR_FORMAT = TimestampFormat(
    rf"\d\d-[A-Za-z]{{3}}-{_YEAR_PATTERN} \d\d:\d\d [AaPp][Mm]", "dd-MMM-yyyy hh:mm a"
)
# 2025-04-07T09:05:03.250
ISO_FORMAT = TimestampFormat(rf"{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?")
ALL_TIMESTAMP_FORMATS = (
    STANDARD_FORMAT,
    MONTH_FIRST_FORMAT,
    TWELVE_HOUR_FORMAT,
    ISO_FORMAT,
)


def parse_time(
    text: ColumnOrName, layouts: Sequence[TimestampFormat] = (STANDARD_FORMAT,)
) -> Column:
    """Parse a trimmed string in any of the given formats as a UTC timestamp."""
    text = as_column(text)
    return F.coalesce(*(fmt.read(text) for fmt in layouts))


def parse_money(text: ColumnOrName) -> Column:
    """Parse an amount as a double, keeping only ASCII digits and dots. Signs, symbols and letters are stripped."""
    digits = F.nullif(F.regexp_replace(text, "[^0-9.]+", ""), F.lit(""))
    return F.nullif(digits.try_cast("double"), F.lit(math.inf))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a trimmed string of ASCII digits with an optional sign as a bigint."""
    text = as_column(text)
    return F.when(_matches_pattern(text, "[+-]?[0-9]+"), text.try_cast("long"))


def _matches_pattern(text: Column, regex: str) -> Column:
    return text.rlike(rf"\A{regex}\z")
