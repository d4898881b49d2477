"""Test that medallion loads are idempotent, resumable and independent of batching."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import START_TIME, generate_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_partition_ids,
    get_physical_plan,
    rows_of,
)
from tillwatch import schemas
from tillwatch.forensics.publish import read_latest_window
from tillwatch.functions.clock import DAY
from tillwatch.medallion import features, loader
from tillwatch.medallion.arrivals import with_features_on_arrival
from tillwatch.medallion.cleaning import clean_usable
from tillwatch.medallion.gold import (
    append_gold,
    get_lookback_start,
    with_features_per_load,
)
from tillwatch.medallion.repair import FEATURE_SCHEMA, VELOCITY_COUNTS, repair_velocity
from tillwatch.medallion.rules import RULE_COLUMNS, Watchlists, with_rule_verdict
from tillwatch.medallion.silver import append_silver
from tillwatch.plans import features_sql, loading_sql, streams_sql
from tillwatch.plans.features import (
    customer_velocity,
    gold_incremental_backfill,
    gold_late_row_repair,
    incremental_feature_drift,
)
from tillwatch.plans.loading import raw_load_runs
from tillwatch.sources.warehouse import Warehouse


@pytest.fixture
def watchlists(odd):
    return Watchlists(odd.watchlists)


def test_schemas_have_expected_column_counts():
    assert [
        len(schema)
        for schema in (schemas.RAW, schemas.SILVER, schemas.GOLD, schemas.PUBLISHED)
    ] == [37, 36, 55, 91]


def test_history_features_match_hand_computed_values(spark):
    seconds_and_amounts = [
        (None, 4.0),
        (0.9, None),
        (3600, 8.0),
        (3600.5, 3.0),
        (3601, 10.0),
        (90_001, 0.0),
    ]
    rows = [
        {
            "transaction_id": f"t{i}",
            "customer_id": "one",
            "amount_clean": amount,
            "transaction_timestamp": seconds
            and START_TIME + timedelta(seconds=seconds),
        }
        for i, (seconds, amount) in enumerate(seconds_and_amounts)
    ]
    features_df = features.with_history_features(
        create_df(spark, schemas.SILVER, rows)
    ).orderBy("transaction_id")
    assert rows_of(features_df.select(*features.HISTORY_FEATURES)) == [
        (0, 0, None, None, 0),
        (0, 0, None, None, 1),
        (2, 2, 59, 2.0, 3),
        (2, 2, 0, 0.5, 3),
        (2, 3, 0, 2.0, 4),
        (0, 1, 1440, 0.0, 5),
    ]


def test_watchlists_over_inline_limit_produce_same_verdicts(odd):
    verdicts_df = with_rule_verdict(
        odd.history, Watchlists(odd.watchlists, max_inline_entries=2)
    )
    assert_matches_sql(
        verdicts_df.select("transaction_id", *RULE_COLUMNS),
        features_sql.RULE_VERDICTS,
        odd.folder,
    )


def test_refresh_resumes_interrupted_run_and_is_idempotent(odd, watchlists, warehouse):
    loader.adopt_history(odd.history, watchlists, warehouse)
    append_silver(odd.raw.filter(F.col("ingested_at") < "2025-02-14"), warehouse.silver)
    assert_matches_sql(
        loader.refresh(odd.raw, watchlists, warehouse),
        loading_sql.APPENDED_GOLD,
        odd.folder,
    )
    assert loader.refresh(odd.raw, watchlists, warehouse).isEmpty()
    gold_sql = f"({loading_sql.REBUILT_GOLD}) UNION ALL ({loading_sql.APPENDED_GOLD})"
    assert_matches_sql(warehouse.gold.read(), gold_sql, odd.folder)
    assert_same_rows(
        rows_of(warehouse.silver.read()),
        rows_of(warehouse.gold.read().select(schemas.SILVER.names)),
    )


def test_reset_overwrites_existing_tables(odd, watchlists, warehouse):
    loader.adopt_history(odd.history, watchlists, warehouse)
    loader.refresh(odd.raw, watchlists, warehouse, reset=True)
    assert_matches_sql(warehouse.silver.read(), loading_sql.REBUILT_SILVER, odd.folder)
    assert_matches_sql(
        warehouse.gold.read(), loading_sql.GOLD_OF_ALL_RECORDS, odd.folder
    )


def test_append_to_missing_gold_table_matches_full_rebuild(odd, watchlists, warehouse):
    assert_matches_sql(
        append_gold(odd.history, watchlists, warehouse.gold),
        loading_sql.REBUILT_GOLD,
        odd.folder,
    )


def test_batched_requests_match_sequential_runs(spark, odd, watchlists, warehouse):
    requests = list(loader.read_requests(odd.load_runs, odd.raw))
    sequential_warehouse = Warehouse.at(spark)
    loader.run_requests(requests, odd.raw, watchlists, warehouse)
    for request in requests:
        batch_df = odd.raw.filter(
            (F.col("ingested_at") == request.stamp) & F.lit(request.record_count > 0)
        )
        loader.run(batch_df, watchlists, sequential_warehouse, request.reset)
    for layer in ("raw", "silver", "gold"):
        assert_same_rows(
            *(
                rows_of(getattr(target, layer).read())
                for target in (warehouse, sequential_warehouse)
            )
        )


def test_paginated_request_log_is_fully_replayed(spark, odd, monkeypatch):
    monkeypatch.setattr(loader, "REQUESTS_PER_PAGE", 3)
    assert odd.load_runs.count() > 2 * loader.REQUESTS_PER_PAGE
    assert_matches_sql(
        raw_load_runs(spark, odd.folder), loading_sql.RAW_ROWS_PER_REQUEST, odd.folder
    )


def test_incremental_and_publish_reads_prune_partitions_before_and_after_compaction(
    spark, watchlists, warehouse
):
    def create_daily_df(id_prefix):
        timestamps = [START_TIME + timedelta(days=day) for day in range(25)]
        rows = [
            {
                "transaction_id": f"{id_prefix}{ts}",
                "transaction_timestamp": ts,
                "ingested_at": ts,
            }
            for ts in timestamps
        ]
        return create_df(spark, schemas.GOLD, rows)

    for table in (warehouse.silver, warehouse.gold):
        table.append(create_daily_df("first"))
        table.append(create_daily_df("second"))
    latest_day = warehouse.gold.cursor() // DAY
    for _ in range(2):
        lookback_df = warehouse.silver.read_recent(get_lookback_start(warehouse.gold))
        assert get_partition_ids(lookback_df.inputFiles()) == set(
            range(latest_day - 2, latest_day + 1)
        )
        assert get_partition_ids(read_latest_window(warehouse).inputFiles()) == set(
            range(latest_day - 15, latest_day + 1)
        )
        assert read_latest_window(warehouse).count() == 2 * 16
        warehouse.silver.compact()
        warehouse.gold.compact()
    assert len(warehouse.gold.read().inputFiles()) == 25


def test_backfill_of_frequent_loads_uses_two_day_lookback_per_load(spark, tmp_path):
    history = [
        row
        | {
            "ingested_at": row["ingested_at"]
            + timedelta(hours=int(row["transaction_id"], 16) % 24)
        }
        for row in generate_edge_case_tables()["silver_history"]
    ]
    data_dir = write_tables(tmp_path, {"silver_history": history})
    assert_matches_sql(
        gold_incremental_backfill(spark, data_dir),
        features_sql.INCREMENTAL_FEATURES,
        data_dir,
    )


def test_repair_only_updates_velocity_counts_and_is_idempotent(odd, warehouse):
    table = warehouse.dated_table("features", FEATURE_SCHEMA)
    before_df = table.replace(with_features_per_load(odd.history))
    repaired_partitions = table.parts_of(
        before_df.join(repair_velocity(table), "transaction_id", "left_semi")
    ) - {None}
    after_df = table.read()
    assert (
        get_partition_ids(set(before_df.inputFiles()) - set(after_df.inputFiles()))
        == repaired_partitions
    )
    assert set() < repaired_partitions < get_partition_ids(after_df.inputFiles())
    assert_matches_sql(
        after_df.select("transaction_id", *VELOCITY_COUNTS),
        features_sql.VELOCITY_COUNTS,
        odd.folder,
    )
    assert_same_rows(
        rows_of(after_df.drop(*VELOCITY_COUNTS)),
        rows_of(before_df.drop(*VELOCITY_COUNTS)),
    )
    assert repair_velocity(table).isEmpty()


def test_repair_persists_across_warehouse_queries(spark, odd, warehouse):
    assert not gold_late_row_repair(spark, odd.folder, warehouse.root).isEmpty()
    assert (
        incremental_feature_drift(spark, odd.folder, warehouse.root)
        .filter("velocity_24h_differs > 0")
        .isEmpty()
    )
    assert gold_late_row_repair(spark, odd.folder, warehouse.root).isEmpty()


def test_features_on_arrival_match_sql_when_loads_are_batched(odd):
    features_df = with_features_on_arrival(odd.history, loads_at_once=5)
    result_df = features_df.select(
        "transaction_id", "ingested_at", *features.HISTORY_FEATURES
    )
    assert_matches_sql(result_df, streams_sql.FEATURES_ON_ARRIVAL, odd.folder)


def test_cleaning_requires_no_shuffle_and_parses_each_amount_once(odd):
    plan = get_physical_plan(clean_usable(odd.raw).select("amount_clean"))
    assert "Exchange" not in plan
    assert plan.count("regexp_replace(amount_raw") == 1


def test_history_features_require_one_shuffle_and_sort_per_partition_key(odd):
    plan = get_physical_plan(features.with_history_features(odd.history))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (2, 2)


def test_single_feature_query_prunes_unused_columns(spark, odd):
    plan = get_physical_plan(customer_velocity(spark, odd.folder), "formatted")
    assert (
        "ReadSchema: struct<transaction_id:string,transaction_timestamp:timestamp,customer_id:string>"
        in plan
    )
