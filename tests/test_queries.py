"""Validate every query that has a SQL equivalent against its reference SQL."""

import pytest

from tests.odd_tables import write_tables
from tests.stated_queries import SQL_BY_QUERY
from tests.support import assert_matches_sql, get_data_dir, get_physical_plan
from tillwatch.plans import (
    cleaning,
    features,
    loading,
    reports,
    rings,
    signals,
    streams,
)

# Together, these queries cover every operator that handles skewed keys separately.
BROAD_QUERIES = (
    loading.gold_full_rebuild,
    features.gold_late_row_repair,
    features.watchlist_hit_report,
    signals.forensic_signal_table,
    reports.score_ranking_metrics,
    rings.shared_users_so_far,
    rings.fraud_ring_components,
    rings.drop_address_exposure_hops,
    streams.stream_history_features,
)
END_TO_END_QUERIES = (
    loading.silver_full_rebuild,
    loading.medallion_run_requests,
    reports.business_summary,
    reports.score_threshold_sweep,
    reports.score_distribution_summary,
    reports.feed_late_arrivals,
)


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_matches_sql_on_edge_cases(spark, odd, query):
    result_df = query(spark, odd.folder)
    assert_matches_sql(result_df, SQL_BY_QUERY[query], odd.folder)
    plan = get_physical_plan(result_df)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.usefixtures("split_heavy_keys")
@pytest.mark.parametrize("query", BROAD_QUERIES, ids=name_of)
def test_matches_sql_with_skewed_keys_split(spark, odd, query):
    assert_matches_sql(query(spark, odd.folder), SQL_BY_QUERY[query], odd.folder)


@pytest.mark.parametrize("query", [*BROAD_QUERIES, *END_TO_END_QUERIES], ids=name_of)
def test_matches_sql_on_sample_data(spark, query):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("query", [*BROAD_QUERIES, *END_TO_END_QUERIES], ids=name_of)
def test_matches_sql_on_empty_tables(spark, tmp_path, query):
    data_dir = write_tables(tmp_path, {})
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_empty_table_profile_includes_every_column(spark, tmp_path):
    profile = cleaning.raw_column_profile(spark, write_tables(tmp_path, {})).collect()
    assert [tuple(row[1:]) for row in profile] == [(0, 0, 0, 0, 0, None)] * 37
