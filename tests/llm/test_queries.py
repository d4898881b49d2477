"""Test corpus queries that have a SQL equivalent against that SQL run in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, get_data_dir, rows_of
from tillwatch.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.substring_dedup: queries_sql.WORDS_LEFT_AFTER_SUBSTRING_DEDUP,
    queries.benchmark_overlap: queries_sql.WORDS_SHARED_WITH_BENCHMARK,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_sample_corpus(spark, query):
    data_dir = get_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    result_df = query(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(rows_of(result_df), rows_of(expected))
