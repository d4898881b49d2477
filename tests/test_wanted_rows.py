"""Tests for computing statistics on selected rows of long histories. All test data is synthetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows_of
from tillwatch.forensics import statistics as stats
from tillwatch.kernels import order


def test_statistics_for_selected_rows_use_full_history(spark, task_size):
    df = spark.range(70).selectExpr(
        "string(id) AS transaction_id",
        "IF(id % 5 = 0, string(id % 3), 'busy') AS group_key",
        "id AS micros",
        "double(id * id % 37) AS amount",
        "IF(id % 2 = 0, concat('device', id), NULL) AS device_id",
    )
    is_selected = F.when(F.col("micros") > 2, F.col("micros") % 7 == 0)
    statistics = [
        stats.quartile_fence,
        stats.robust_zscore,
        stats.running_percentile,
        stats.zscore,
    ]
    passthrough_columns = ["transaction_id", "micros", "device_id"]
    expected_df = stats.compute_customer_statistics(
        df, statistics, passthrough_columns, most_rows=0
    ).filter(is_selected)
    actual_df = stats.compute_statistics_where(
        is_selected, df, statistics, passthrough_columns, most_rows=None
    )
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert_same_rows(
        rows_of(actual_df.select(expected_df.columns)), rows_of(expected_df)
    )


def test_quartiles_are_computed_only_for_selected_rows(monkeypatch):
    lookup_sizes, original_code_at = [], order.code_at

    def spy_code_at(codes, weights, ranges, ranks):
        lookup_sizes.append(ranks.size)
        return original_code_at(codes, weights, ranges, ranks)

    monkeypatch.setattr(order, "code_at", spy_code_at)
    table = pa.table(
        {"amount": np.arange(1_002.0), "_wanted": np.arange(1_002) == 1_001}
    )
    result = order.order_statistics(
        table, np.zeros(1_002, np.int64), "amount", {"upper": 0.75}, [], []
    )
    assert (result["upper"][-1], lookup_sizes) == (750, [1])
