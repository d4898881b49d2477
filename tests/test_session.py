"""Tests for temporary session configuration and concurrent execution."""

from pathlib import Path
from urllib.parse import urlparse

from tillwatch.session import run_concurrently, session_defaults, session_settings
from tillwatch.sources.folders import stage, staging_scope

COMPRESSION_CODEC_KEY = "spark.sql.parquet.compression.codec"


def test_default_does_not_override_explicit_session_config(spark):
    with session_settings(spark, {COMPRESSION_CODEC_KEY: "gzip"}):
        with session_defaults(spark, {COMPRESSION_CODEC_KEY: "zstd"}):
            assert spark.conf.get(COMPRESSION_CODEC_KEY) == "gzip"
        assert spark.conf.get(COMPRESSION_CODEC_KEY) == "gzip"
    assert spark.conf.get(COMPRESSION_CODEC_KEY, None) is None


def test_default_persists_until_last_overlapping_context_exits(spark):
    first_context = session_defaults(spark, {COMPRESSION_CODEC_KEY: "zstd"})
    first_context.__enter__()
    with session_defaults(spark, {COMPRESSION_CODEC_KEY: "zstd"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(COMPRESSION_CODEC_KEY) == "zstd"
    assert spark.conf.get(COMPRESSION_CODEC_KEY, None) is None


def test_run_concurrently_preserves_result_order_and_staging_scope(spark):
    with staging_scope(spark):
        staged_df, row_count = run_concurrently(
            spark, lambda: stage(spark.range(3)), spark.range(5).count
        )
        assert (staged_df.count(), row_count) == (3, 5)
    assert not Path(urlparse(staged_df.inputFiles()[0]).path).exists()
