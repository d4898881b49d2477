"""Full rebuilds and incremental appends for the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import clock
from tillwatch.functions.columns import filter_without_pushdown
from tillwatch.medallion.cleaning import clean, clean_usable
from tillwatch.sources.tables import DatePartitionedTable

# 1 January 1900, the cursor of an empty table.
INITIAL_CURSOR = -25_567 * clock.DAY


def rebuild_silver(raw_df: DataFrame, silver: DatePartitionedTable) -> DataFrame:
    """Overwrite the silver table with the usable records, and return the written rows."""
    return silver.replace(clean_usable(raw_df))


def append_silver(raw_df: DataFrame, silver: DatePartitionedTable) -> DataFrame:
    """Append the records loaded after the silver cursor, and return the written rows.

    Unlike a rebuild, this keeps records whose amount or timestamp is present but cannot be parsed,
    with null in that column.
    """
    cursor = silver.cursor()
    cursor = INITIAL_CURSOR if cursor is None else cursor
    load_time = F.col("ingested_at")
    # Raw load timestamps sort lexicographically, so this predicate lets the scan skip old files. Padded
    # values sort outside the digit range and pass; the exact filter is applied after parsing.
    maybe_new = (load_time > clock.format_timestamp(cursor)) | (load_time < "0")
    candidates_df = raw_df.filter(maybe_new).dropna(
        subset=["amount_raw", "transaction_timestamp"]
    )
    return silver.append(
        filter_without_pushdown(
            clean(candidates_df), load_time > clock.timestamp_literal(cursor)
        )
    )
