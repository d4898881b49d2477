"""Fixtures that make small corpora exercise the large-corpus code paths."""

import pytest

from tillwatch.llm.blocks import BLOCK_BYTES_KEY
from tillwatch.session import session_settings


@pytest.fixture
def small_blocks(spark):
    """Force many small blocks, with messages that span multiple Arrow batches."""
    with session_settings(
        spark,
        {BLOCK_BYTES_KEY: "2000", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        yield
