"""Tests for streaming jobs with incremental file arrival and recovery from mid-batch failures."""

import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.odd_tables import START_TIME, write_tables
from tests.stated_queries import SQL_BY_QUERY
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    rows_of,
    run_sql,
)
from tillwatch import schemas
from tillwatch.forensics.decision import DECISION_COLUMNS
from tillwatch.functions.clock import DAY
from tillwatch.medallion.features import HISTORY_FEATURES
from tillwatch.medallion.rules import Watchlists
from tillwatch.model.classifier import BoostingParams, train
from tillwatch.model.dataset import split_features
from tillwatch.operators.mahalanobis import fit_distance
from tillwatch.plans import streams, streams_sql
from tillwatch.session import session_settings
from tillwatch.sources.inputs import (
    RAW_TRANSACTIONS,
    SCORED_TRANSACTIONS,
    SILVER_HISTORY,
    WATCHLISTS,
    InputTables,
)
from tillwatch.sources.tables import MAX_SEGMENTS_PER_PARTITION, Table
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.alerts import TRANSACTION_TIMES, build_velocity_alerts_job
from tillwatch.streaming.decisions import build_live_decisions_job
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.scoring import build_history_features_job
from tillwatch.streaming.screening import build_customer_baselines_job


def in_any_order(table):
    return [table.slice(0, 150), table.slice(150, 1), table.slice(151)]


def as_whole_loads(table):
    load_times = pc.unique(table["ingested_at"]).sort()
    midpoint = len(load_times) // 2
    groups = (
        load_times[:midpoint],
        load_times[midpoint : midpoint + 1],
        load_times[midpoint + 1 :],
    )
    return [table.filter(pc.is_in(table["ingested_at"], group)) for group in groups]


@pytest.fixture
def deliver(spark, odd, warehouse, tmp_path):
    """Run a stream after each of three input files arrives, failing the second run right after its first write."""
    original_append_batch = Table.append_batch

    def append_then_fail(*args):
        original_append_batch(*args)
        raise InterruptedError("stopped by the test")

    def run(query, table_name, split_fn):
        source_dir = tmp_path / f"{table_name}.parquet"
        source_dir.mkdir()
        for static_table in {WATCHLISTS, SILVER_HISTORY} - {table_name}:
            shutil.copy(odd.path(static_table), tmp_path)
        for i, chunk in enumerate(split_fn(pq.read_table(odd.path(table_name)))):
            pq.write_table(chunk, source_dir / f"{i}.parquet")
            with pytest.MonkeyPatch.context() as patch:
                if i == 1:
                    patch.setattr(Table, "append_batch", append_then_fail)
                    with pytest.raises(
                        StreamingQueryException, match="stopped by the test"
                    ):
                        query(spark, str(tmp_path), warehouse.root)
                else:
                    result_df = query(spark, str(tmp_path), warehouse.root)
        return result_df

    return run


@pytest.mark.parametrize(
    "query, table_name",
    [
        (streams.stream_raw_to_silver, RAW_TRANSACTIONS),
        (streams.stream_rule_verdicts, RAW_TRANSACTIONS),
        (streams.stream_hourly_verdict_totals, SILVER_HISTORY),
        (streams.stream_customer_baselines, SILVER_HISTORY),
        (streams.stream_velocity_alerts, SILVER_HISTORY),
        (streams.stream_ring_alerts, SILVER_HISTORY),
    ],
)
def test_output_is_independent_of_order_batching_and_restarts(
    odd, deliver, query, table_name
):
    assert_matches_sql(
        deliver(query, table_name, in_any_order), SQL_BY_QUERY[query], odd.folder
    )


def test_running_stream_processes_new_files(spark, odd, warehouse, tmp_path):
    inputs = InputTables(spark, str(tmp_path))
    is_fraud = F.col("is_fraud").eqNullSafe(1)
    odd.history.filter(is_fraud).coalesce(1).write.parquet(inputs.path(SILVER_HISTORY))
    job = build_customer_baselines_job(
        inputs.stream(SILVER_HISTORY, files_per_batch=1), warehouse
    )
    streaming_query = replace(job, batches_per_compaction=2).start(
        every="100 milliseconds"
    )
    try:
        odd.history.filter(~is_fraud).repartition(2).write.parquet(
            inputs.path(SILVER_HISTORY), "append"
        )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert job.sink.has_batch(2)
    assert_matches_sql(job.sink.read(), streams_sql.CUSTOMER_BASELINES, odd.folder)


def test_history_persists_across_batches(odd, deliver, task_size):
    query = streams.stream_history_features
    assert_matches_sql(
        deliver(query, SILVER_HISTORY, as_whole_loads), SQL_BY_QUERY[query], odd.folder
    )


def test_streaming_scores_use_features_as_of_ingestion(spark, odd, deliver, warehouse):
    model = train(
        split_features(odd.history), settings=BoostingParams(most_trees=3)
    ).save(spark, warehouse.model_path)
    streamed_df = deliver(
        streams.stream_model_scoring, RAW_TRANSACTIONS, as_whole_loads
    )
    scored_df = model.score(
        spark.createDataFrame(run_sql(streams_sql.GOLD_OF_ARRIVING_RECORDS, odd.folder))
    )
    expected_df = scored_df.selectExpr(
        "transaction_id", "is_fraud", "ai_fraud_score", "int(ai_fraud_score >= 0.75)"
    )
    assert_same_rows(rows_of(streamed_df), rows_of(expected_df))


def test_live_decisions_are_exactly_once_and_independent_of_batching(
    spark, odd, deliver
):
    decisions_df = deliver(
        streams.stream_live_decisions, SCORED_TRANSACTIONS, as_whole_loads
    )
    assert_same_rows(
        rows_of(decisions_df.dropna().select("transaction_id")),
        rows_of(odd.scored.select("transaction_id")),
    )
    assert_same_rows(
        rows_of(decisions_df), rows_of(streams.stream_live_decisions(spark, odd.folder))
    )


def test_live_decisions_use_fifteen_day_lookback(spark, warehouse, tmp_path):
    def make_transactions(day, customer_ids):
        event_time = START_TIME + timedelta(days=day)
        return [
            {
                "customer_id": customer_id,
                "device_id": "kiosk",
                "transaction_timestamp": event_time,
            }
            for customer_id in customer_ids
        ]

    for load, rows in enumerate(
        [
            make_transactions(0, "aaaabcdefg"),
            make_transactions(0.01, "ah"),
            make_transactions(16, "a"),
        ]
    ):
        rows_with_ids = [
            row | {"transaction_id": f"t{load}{i}"} for i, row in enumerate(rows)
        ]
        create_df(spark, schemas.SCORED, rows_with_ids).write.parquet(
            f"{tmp_path}/{SCORED_TRANSACTIONS}.parquet", "append"
        )
        decisions_df = streams.stream_live_decisions(
            spark, str(tmp_path), warehouse.root
        )
    reasons = dict(rows_of(decisions_df.select("transaction_id", "risk_reason")))
    assert {txn_id for txn_id, reason in reasons.items() if "velocity" in reason} == {
        "t10"
    }
    assert {txn_id for txn_id, reason in reasons.items() if "(ring)" in reason} == {
        "t10",
        "t11",
    }


def test_ring_detection_ignores_expired_activity_and_future_loads(spark, tmp_path):
    def make_transaction(device, index, event_day, load_day):
        timestamps = {
            "transaction_timestamp": START_TIME + timedelta(days=event_day),
            "ingested_at": START_TIME + timedelta(days=load_day),
        }
        return {
            "transaction_id": f"{device}{index}",
            "customer_id": f"{device}{index}",
            "device_id": device,
            **timestamps,
        }

    rows = [make_transaction("rental", i, 20 * i, 141) for i in range(8)]
    rows += [make_transaction("kiosk", i, 140, 141 + i // 7) for i in range(8)]
    decisions_df = streams.stream_live_decisions(
        spark, write_tables(tmp_path, {SCORED_TRANSACTIONS: rows})
    )
    reasons = dict(rows_of(decisions_df.select("transaction_id", "risk_reason")))
    assert len(reasons) == len(rows) and {
        txn_id for txn_id in reasons if "(ring)" in reasons[txn_id]
    } == {"kiosk7"}


def test_small_loads_reuse_window_fit_across_restarts(spark, tmp_path, monkeypatch):
    def make_transaction(index, load_hour, device, hours=0):
        timestamps = {
            "transaction_timestamp": START_TIME + timedelta(hours=hours),
            "ingested_at": START_TIME + timedelta(hours=load_hour),
        }
        keys = {
            "transaction_id": f"t{index}",
            "customer_id": f"c{index}",
            "device_id": device,
        }
        return {
            **keys,
            **timestamps,
            "amount_clean": 3.0 + index**2 % 97 + 900 * load_hour,
        }

    def run_decisions(subdir, *batches):
        inputs = InputTables(spark, f"{tmp_path}/{subdir}")
        warehouse = Warehouse(spark, f"{tmp_path}/{subdir}/tables")
        fit_row_counts.clear()
        for rows in batches:
            create_df(spark, schemas.SCORED, rows).write.parquet(
                inputs.path(SCORED_TRANSACTIONS), "append"
            )
            scored_df = inputs.stream(SCORED_TRANSACTIONS).selectExpr(
                "*", "amount_clean / 10000 AS ai_fraud_score"
            )
            decisions_df = build_live_decisions_job(scored_df, warehouse).drain()
        return list(fit_row_counts), rows_of(
            decisions_df.select("transaction_id", "risk_reason", *DECISION_COLUMNS)
        )

    def spy_fit_distance(df, features):
        distance_model = fit_distance(df, features)
        fit_row_counts.append(distance_model.total_rows)
        return distance_model

    fit_row_counts = []
    monkeypatch.setattr("tillwatch.forensics.signals.fit_distance", spy_fit_distance)
    initial_rows = [
        make_transaction(i, 0, "kiosk" if i < 7 else None) for i in range(150)
    ]
    # One new row is below the refit threshold of 1% of the window; two rows or four hours exceed it.
    incremental_rows = [
        make_transaction(150, 1, "kiosk"),
        make_transaction(151, 2, None),
        make_transaction(152, 3, None, hours=4),
    ]

    row_counts, single_run_rows = run_decisions(
        "whole", initial_rows + incremental_rows
    )
    assert row_counts == [150, 152, 153]
    assert {row[0] for row in single_run_rows if "(ring)" in row[1]} == {"t150"}
    row_counts, restarted_rows = run_decisions(
        "restarted", initial_rows, incremental_rows
    )
    assert row_counts == [150, 150, 152, 153]
    assert_same_rows(restarted_rows, single_run_rows)


@pytest.fixture
def day_by_day(spark, tmp_path, monkeypatch):
    """Stream daily loads, then a late load dated the first day, recording the stored rows scanned per batch."""
    original_scan, file_row_counts = Table._scan, []

    def spy_scan(table, directories):
        directories = list(directories)
        files = (
            file
            for directory in directories
            for file in Path(table.path, directory).glob("*.parquet")
        )
        file_row_counts.extend(pq.read_metadata(file).num_rows for file in files)
        return original_scan(table, directories)

    def run(build_job, days):
        inputs = InputTables(spark, write_tables(tmp_path, {}))
        scanned_per_batch = []
        Path(inputs.path(SILVER_HISTORY)).unlink()
        for load, day in enumerate([*range(days), 0]):
            timestamps = {
                "transaction_timestamp": START_TIME + timedelta(days=day),
                "ingested_at": START_TIME + timedelta(days=load),
            }
            base_row = {
                "customer_id": "regular",
                "device_id": "phone",
                "amount_clean": load + 1.0,
                **timestamps,
            }
            load_df = create_df(
                spark,
                schemas.SILVER,
                [base_row | {"transaction_id": f"{load}-{i}"} for i in range(4)],
            )
            load_df.coalesce(1).write.parquet(inputs.path(SILVER_HISTORY), "append")
        job = build_job(inputs.stream(SILVER_HISTORY, files_per_batch=1))

        def measure_batch(batch_df, batch_id):
            file_row_counts.clear()
            result = job.per_batch(batch_df, batch_id)
            scanned_per_batch.append(sum(file_row_counts))
            return result

        monkeypatch.setattr(Table, "_scan", spy_scan)
        return (
            replace(job, per_batch=measure_batch).drain(),
            inputs.folder,
            scanned_per_batch,
        )

    return run


def test_alerts_keep_scans_bounded_and_include_late_rows(warehouse, day_by_day):
    alerts_df, data_dir, rows_scanned = day_by_day(
        lambda silver_df: build_velocity_alerts_job(silver_df, warehouse), days=30
    )
    assert_matches_sql(alerts_df, streams_sql.VELOCITY_ALERTS, data_dir)
    assert alerts_df.count() == 4 and max(rows_scanned) <= 2 * rows_scanned[2]
    assert (
        len({Path(file).parent for file in alerts_df.inputFiles()})
        < MAX_SEGMENTS_PER_PARTITION
    )
    assert (
        warehouse.dated_table("transaction_times", TRANSACTION_TIMES).read().count()
        == 31 * 4
    )


def test_features_skip_finalized_loads_and_include_late_rows(warehouse, day_by_day):
    stored_df, data_dir, rows_scanned = day_by_day(
        lambda silver_df: build_history_features_job(silver_df, warehouse, DAY), days=8
    )
    features_df = stored_df.select("transaction_id", "ingested_at", *HISTORY_FEATURES)
    assert_matches_sql(features_df, streams_sql.FEATURES_ON_ARRIVAL, data_dir)
    assert rows_scanned[5] == rows_scanned[6] == rows_scanned[7] < rows_scanned[8]


@pytest.mark.usefixtures("split_heavy_keys")
def test_skewed_ip_is_split_across_partitions_when_watchlist_is_not_broadcast(
    spark, warehouse, tmp_path
):
    watchlist_rows = [
        {"kind": "bad_ip", "listed_value": f"2001:db8::{i}"} for i in range(300)
    ]
    transactions = [
        {"transaction_id": f"t{i}", "ip_address": "2001:db8::7"} for i in range(400)
    ]
    inputs = InputTables(
        spark,
        write_tables(
            tmp_path, {WATCHLISTS: watchlist_rows, SILVER_HISTORY: transactions}
        ),
    )
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        flagged_df = Watchlists(inputs.watchlists, max_inline_entries=10).mark(
            inputs.stream(SILVER_HISTORY)
        )
        sink = warehouse.table(
            "tasks", StructType.fromDDL("_on_bad_ip boolean, task int")
        )
        stored_df = StreamJob(
            flagged_df.withColumn("task", F.spark_partition_id()), sink
        ).drain()
    task_counts = stored_df.groupBy(stored_df.columns).count().collect()
    assert (
        sum(count for is_listed, _, count in task_counts if is_listed) == 400
        and max(count for *_, count in task_counts) < 200
    )
