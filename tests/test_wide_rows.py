"""Verify that wide rows are joined one-to-one with their derived columns and shuffled once, in compressed form."""

from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, rows_of
from tillwatch.kernels.parcels import join_one_to_one
from tillwatch.medallion import loader
from tillwatch.medallion.gold import rebuild_gold
from tillwatch.medallion.rules import Watchlists
from tillwatch.medallion.silver import append_silver
from tillwatch.operators import wide_rows
from tillwatch.operators.wide_rows import WideRows
from tillwatch.plans import loading, loading_sql


@pytest.mark.parametrize("most_tasks", [0, wide_rows.MOST_TASKS_FOR_PARCELS])
def test_derived_columns_join_one_to_one_and_duplicates_span_partitions(
    spark, split_heavy_keys, monkeypatch, most_tasks
):
    monkeypatch.setattr(wide_rows, "MOST_TASKS_FOR_PARCELS", most_tasks)
    input_rows = [
        ("x", None, None),
        (None, "x", None),
        (None, None, 1),
        *[("x", "x", 2)] * 100,
    ]
    input_df = spark.createDataFrame(
        input_rows, "a string, b string, day long"
    ).withColumn("at", F.timestamp_seconds("day"))

    def add_derived_columns(df):
        row_number = F.row_number().over(Window.partitionBy("a", "b").orderBy("a"))
        return df.withColumns({"place": row_number, "has_a": F.isnotnull("a")})

    wide = WideRows(input_df, ["a", "b"], F.col("day"))
    joined_df = wide.with_columns(add_derived_columns(wide.narrow), ["place", "has_a"])
    actual_rows = rows_of(joined_df.withColumn("task", F.spark_partition_id()))
    assert_same_rows(
        [row[:-1] for row in actual_rows], rows_of(add_derived_columns(input_df))
    )
    assert len({row[-1] for row in actual_rows}) > 8


def test_one_to_one_join_rejects_mismatched_keys():
    with pytest.raises(ValueError, match="one to one"):
        join_one_to_one(
            pa.table({"key": [1, 2]}),
            pa.table({"key": [1, 1], "value": [5, 6]}),
            ["key"],
            ["value"],
        )


def test_rebuild_shuffles_only_history_inputs_as_rows(
    odd, warehouse, shuffled_for_writes
):
    gold_df = rebuild_gold(odd.history, Watchlists(odd.watchlists), warehouse.gold)
    assert [shuffled_for_writes(name) for name in ("_passengers", "user_agent")] == [
        0,
        0,
    ]
    assert [shuffled_for_writes(name) for name in ("_parcel", "transaction_id")] == [
        1,
        1,
    ]
    assert (
        pq.read_metadata(urlparse(gold_df.inputFiles()[0]).path)
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )


def test_full_history_append_avoids_full_row_shuffle_and_is_idempotent(
    odd, warehouse, shuffled_for_writes
):
    appended_df = loading.gold_append_full_history(
        odd.spark, odd.folder, warehouse.root
    )
    assert [
        shuffled_for_writes(name) for name in ("_passengers", "user_agent", "_parcel")
    ] == [0, 0, 2]
    assert_matches_sql(
        appended_df, loading_sql.APPENDED_GOLD_WITH_FULL_HISTORY, odd.folder
    )
    assert loading.gold_append_full_history(
        odd.spark, odd.folder, warehouse.root
    ).isEmpty()


def test_incremental_append_avoids_full_row_shuffle_of_context_and_new_rows(
    spark, odd, shuffled_for_writes
):
    appended_df = loading.medallion_incremental_refresh(spark, odd.folder)
    assert [
        shuffled_for_writes(name) for name in ("_passengers", "user_agent", "_parcel")
    ] == [0, 0, 2]
    assert_matches_sql(appended_df, loading_sql.APPENDED_GOLD, odd.folder)


def test_restart_shuffles_pending_rows_once_and_rerun_adds_no_shuffle(
    odd, warehouse, shuffled_for_writes
):
    watchlists = Watchlists(odd.watchlists)
    loader.adopt_history(odd.history, watchlists, warehouse)
    append_silver(odd.raw.filter(F.col("ingested_at") < "2025-02-14"), warehouse.silver)
    for _ in range(2):
        loader.refresh(odd.raw, watchlists, warehouse)
        assert [
            shuffled_for_writes(name)
            for name in ("_passengers", "user_agent", "_parcel")
        ] == [0, 0, 2]
    assert warehouse.gold.read().count() == warehouse.silver.read().count()
