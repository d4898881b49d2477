"""Loader entry points: ingest raw records, then rebuild or append to silver and gold."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import clock
from tillwatch.medallion.gold import append_gold, get_lookback_start, rebuild_gold
from tillwatch.medallion.rules import Watchlists
from tillwatch.medallion.silver import append_silver, rebuild_silver
from tillwatch.session import run_concurrently
from tillwatch.sources.folders import stage, staging_scope
from tillwatch.sources.tables import Table
from tillwatch.sources.warehouse import Warehouse

# The request log controls the writes, so it is read on the driver, one page at a time.
REQUESTS_PER_PAGE = 10_000
_MAX_REQUESTS_PER_WRITE = 100

_LOAD_REPORT_SCHEMA = pa.schema(
    {
        "run_id": "int64",
        "rows_loaded": "int64",
        "rows_in_table": "int64",
        "ingested_at": "string",
    }
)


class LoadRequest(NamedTuple):
    """A request to load the records whose `ingested_at` matches its start time, to the second."""

    run_id: int
    started_at: int
    record_count: int
    reset: bool = False

    @property
    def stamp(self) -> str:
        return clock.format_timestamp(self.started_at)


def adopt_history(
    history: DataFrame, watchlists: Watchlists, warehouse: Warehouse
) -> None:
    """Bootstrap any missing silver or gold table from typed rows whose raw records are no longer available."""
    initializers = {
        warehouse.silver: lambda: warehouse.silver.replace(history),
        warehouse.gold: lambda: rebuild_gold(history, watchlists, warehouse.gold),
    }
    run_concurrently(
        warehouse.spark,
        *(
            initializer
            for table, initializer in initializers.items()
            if not table.exists()
        ),
    )


def refresh(
    raw: DataFrame,
    watchlists: Watchlists,
    warehouse: Warehouse,
    reset: bool = False,
    run_times: Sequence[int] = (),
) -> DataFrame:
    """Load raw records into silver and then gold, and return the written gold rows.

    Each table tracks its own cursor, so repeating the call after any interruption completes the work.
    See `append_gold` for `run_times`.
    """
    with staging_scope(warehouse.spark):
        if reset:
            return rebuild_gold(
                rebuild_silver(raw, warehouse.silver), watchlists, warehouse.gold
            )
        append_silver(raw, warehouse.silver)
        recent_df = warehouse.silver.read_recent(get_lookback_start(warehouse.gold))
        return append_gold(recent_df, watchlists, warehouse.gold, run_times)


def ingest_records(records: DataFrame, raw: Table, reset: bool = False) -> None:
    """Write records to the raw table unchanged. An empty batch leaves existing data intact, even on reset."""
    if records.isEmpty():
        raw.create_if_missing()
    elif reset:
        raw.replace(records)
    else:
        raw.append(records)


def run(
    records: DataFrame,
    watchlists: Watchlists,
    warehouse: Warehouse,
    reset: bool = False,
    run_times: Sequence[int] = (),
) -> DataFrame:
    """Process a load request: ingest its records, then refresh silver and gold from the raw table."""
    ingest_records(records, warehouse.raw, reset)
    raw_df = (
        warehouse.raw.read()
        if reset
        else warehouse.raw.read_recent(warehouse.silver.cursor())
    )
    return refresh(raw_df, watchlists, warehouse, reset, run_times)


def read_requests(
    load_runs: DataFrame, deliveries_df: DataFrame
) -> Iterator[LoadRequest]:
    """Yield the logged requests in order. If several start in the same second, the first gets the records."""
    log_df = load_runs.select(
        F.unix_micros("started_at").alias("start"), "run_id", "reset_data"
    )
    counts_df = stage(deliveries_df.groupBy("ingested_at").count())
    previous_timestamp = None
    for page in _paginate(log_df.orderBy("start", "run_id").toLocalIterator()):
        timestamps = [clock.format_timestamp(entry.start) for entry in page]
        timestamps_df = log_df.sparkSession.createDataFrame(
            pa.table({"ingested_at": timestamps})
        )
        record_counts = dict(
            counts_df.join(timestamps_df, "ingested_at", "left_semi").collect()
        )
        for entry, timestamp in zip(page, timestamps):
            record_count = (
                0
                if timestamp == previous_timestamp
                else record_counts.get(timestamp, 0)
            )
            previous_timestamp = timestamp
            yield LoadRequest(
                entry.run_id, entry.start, record_count, bool(entry.reset_data)
            )


def ingest_requests(
    requests: Iterable[LoadRequest], deliveries_df: DataFrame, raw: Table
) -> DataFrame:
    """Replay requests into the raw table, and report how many rows each loaded and how many of those remain."""
    row_count = raw.read().count()
    report_dfs = [raw.spark.createDataFrame(_LOAD_REPORT_SCHEMA.empty_table())]
    for page in _paginate(requests):
        for batch in _batch_requests(page):
            ingest_records(
                _get_request_records(batch, deliveries_df), raw, batch[0].reset
            )
        report_rows = []
        for request in page:
            row_count = request.record_count + (
                0 if request.reset and request.record_count else row_count
            )
            report_rows.append(
                (
                    request.run_id,
                    request.record_count,
                    row_count,
                    request.stamp if request.record_count else None,
                )
            )
        report_dfs.append(
            stage(
                raw.spark.createDataFrame(
                    pa.table(list(zip(*report_rows)), schema=_LOAD_REPORT_SCHEMA)
                )
            )
        )
    report_df = reduce(DataFrame.unionByName, report_dfs).join(
        raw.read().groupBy("ingested_at").count(), "ingested_at", "left"
    )
    return report_df.select(
        "run_id",
        "rows_loaded",
        "rows_in_table",
        F.zeroifnull("count").alias("rows_surviving"),
    )


def run_requests(
    requests: Iterable[LoadRequest],
    deliveries_df: DataFrame,
    watchlists: Watchlists,
    warehouse: Warehouse,
) -> None:
    """Process requests in batches, producing the same tables as calling `run` for each one in order."""
    for batch in _batch_requests(requests):
        run_times = [request.started_at for request in batch[:-1]]
        run(
            _get_request_records(batch, deliveries_df),
            watchlists,
            warehouse,
            batch[0].reset,
            run_times,
        )


def _batch_requests(requests: Iterable[LoadRequest]) -> Iterator[list[LoadRequest]]:
    """Batch consecutive appends so that they share one write per table. Each reset gets its own batch."""
    batch: list[LoadRequest] = []
    for request in requests:
        if batch and (
            request.reset or batch[0].reset or len(batch) == _MAX_REQUESTS_PER_WRITE
        ):
            yield batch
            batch = []
        batch.append(request)
    if batch:
        yield batch


def _get_request_records(
    requests: Sequence[LoadRequest], deliveries_df: DataFrame
) -> DataFrame:
    return deliveries_df.filter(
        F.col("ingested_at").isin(
            [request.stamp for request in requests if request.record_count]
        )
    )


def _paginate(items: Iterable) -> Iterator[list]:
    iterator = iter(items)
    while page := list(islice(iterator, REQUESTS_PER_PAGE)):
        yield page
