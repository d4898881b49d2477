"""Test that independent steps run concurrently and skewed keys don't delay other keys. All rows are synthetic."""

import threading

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows_of
from tillwatch.medallion.arrivals import with_features_on_arrival
from tillwatch.medallion.features import with_history_features
from tillwatch.medallion.memory import LoadHistory
from tillwatch.operators.cuts import SplitPoints
from tillwatch.operators.history import Past, PastQuantile, Timeline, with_measures
from tillwatch.operators.skew import TASK_ROWS_SETTING
from tillwatch.session import session_settings

NUM_PAYMENTS = 60


@pytest.fixture
def payments(spark):
    """Create one payment per second for a single customer and device, ingested in batches of 20."""
    return spark.range(NUM_PAYMENTS).selectExpr(
        "string(id) AS transaction_id",
        "timestamp_seconds(100 + id DIV 20) AS ingested_at",
        "'customer' AS customer_id",
        "'device' AS device_id",
        "timestamp_seconds(id) AS transaction_timestamp",
        "1D AS amount_clean",
    )


@pytest.fixture
def searches_must_meet(monkeypatch, split_heavy_keys):
    """Make skewed-key detection fail unless two calls run concurrently. Return the set of key columns searched."""
    barrier = threading.Barrier(2, timeout=60)
    original_find = SplitPoints.find
    searched_keys = set()

    def find_with_barrier(df, keys, *args):
        barrier.wait()
        searched_keys.update(keys)
        return original_find(df, keys, *args)

    monkeypatch.setattr(SplitPoints, "find", find_with_barrier)
    return searched_keys


def test_history_features_detect_customer_and_device_skew_concurrently(
    payments, searches_must_meet
):
    counts_df = with_history_features(payments).select(
        "transaction_id", "velocity_1h", "device_risk_score"
    )
    assert_same_rows(rows_of(counts_df), [(str(i), i, i) for i in range(NUM_PAYMENTS)])
    assert searches_must_meet == {"customer_id", "device_id"}


def test_arrival_features_look_up_customer_and_device_history_concurrently(
    payments, warehouse, searches_must_meet
):
    is_first_batch = F.unix_seconds("ingested_at") == 100
    history = LoadHistory(warehouse.silver, None, payments.filter(is_first_batch))
    features_df = with_features_on_arrival(payments.filter(~is_first_batch), history)
    counts_df = features_df.select("transaction_id", "velocity_1h", "device_risk_score")
    assert_same_rows(
        rows_of(counts_df), [(str(i), i, i) for i in range(20, NUM_PAYMENTS)]
    )
    assert searches_must_meet == {"customer_id", "device_id"}


def test_skewed_key_within_task_limit_gets_dedicated_partition(spark):
    # The null key and key 1 have 300 rows each; the other 100 keys have 4 rows each.
    key_expr = (
        "CASE WHEN id < 300 THEN NULL WHEN id < 600 THEN 1 ELSE id DIV 4 END AS key"
    )
    df = spark.range(1_000).selectExpr(
        "id", key_expr, "double(id % IF(id < 600, 300, 4)) AS place"
    )
    measures = {"earlier": Past("count", "id"), "median": PastQuantile("place", 0.5)}
    with session_settings(spark, {TASK_ROWS_SETTING: "400"}):
        result_df = with_measures(df, Timeline(["key"], ["id"]), measures)
    assert result_df.columns == [*df.columns, *measures]
    rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(1_000))
    assert all(
        (row.earlier, row.median)
        == (row.place, (row.place - 1) / 2 if row.place else None)
        for row in rows
    )
    assert [
        {row.key for row in rows if row.task == partition_id} for partition_id in (0, 1)
    ] in ([{None}, {1}], [{1}, {None}])
