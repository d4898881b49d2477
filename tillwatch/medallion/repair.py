"""Detect and repair undercounts left by incremental runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.columns import alias_columns
from tillwatch.medallion.features import (
    HISTORY_FEATURES,
    HISTORY_INPUTS,
    velocity,
    with_history_features,
)
from tillwatch.operators.skew import LookupTable
from tillwatch.sources.folders import stage
from tillwatch.sources.tables import Table

FEATURE_SCHEMA = schemas.select_fields(schemas.GOLD, *HISTORY_INPUTS, *HISTORY_FEATURES)
VELOCITY_COUNTS = ("velocity_1h", "velocity_24h")


def measure_feature_drift(stored_df: DataFrame) -> DataFrame:
    """Report, per load, how many transactions are undercounted relative to a full rebuild and the total shortfall."""
    recomputed_df = with_history_features(
        _select_old_counts(stored_df, [*VELOCITY_COUNTS, "device_risk_score"]),
        [velocity],
    )
    undercounts = alias_columns(
        hour=_undercount("velocity_1h"),
        day=_undercount("velocity_24h"),
        device=_undercount("device_risk_score"),
    )
    metrics = alias_columns(
        distinct_txns=F.count("*"),
        velocity_1h_differs=F.count_if(F.col("hour") != 0),
        velocity_24h_differs=F.count_if(F.col("day") != 0),
        device_risk_differs=F.count_if(F.col("device") != 0),
        velocity_24h_shortfall=F.sum("day"),
        device_risk_shortfall=F.sum("device"),
    )
    return (
        recomputed_df.select("transaction_id", "ingested_at", *undercounts)
        .distinct()
        .groupBy("ingested_at")
        .agg(*metrics)
    )


def repair_velocity(table: Table) -> DataFrame:
    """Update stale velocity counts in a gold or feature table and return the corrections.

    Corrections are merged on transaction_id and customer_id, and only the affected partitions are rewritten.
    """
    stored_df = table.read()
    join_keys = ["transaction_id", "customer_id"]
    count_columns = [
        f"{prefix}_{name}" for name in VELOCITY_COUNTS for prefix in ("old", "new")
    ]
    changes_df = (
        with_history_features(
            _select_old_counts(stored_df, VELOCITY_COUNTS), [velocity], of_device=[]
        )
        .filter((_undercount("velocity_1h") != 0) | (_undercount("velocity_24h") != 0))
        .withColumnsRenamed({name: f"new_{name}" for name in VELOCITY_COUNTS})
        .select(*join_keys, "transaction_timestamp", "ingested_at", *count_columns)
    )
    changes_df = stage(changes_df.dropDuplicates(join_keys))
    corrections_df = changes_df.select(*join_keys, *count_columns)
    if not changes_df.isEmpty():
        corrected_columns = {
            name: F.coalesce(f"new_{name}", name) for name in VELOCITY_COUNTS
        }
        corrections_lookup = LookupTable(corrections_df, join_keys)
        table.rewrite(
            table.parts_of(changes_df),
            lambda df: corrections_lookup.join(df).withColumns(corrected_columns),
        )
    return corrections_df


def _select_old_counts(stored_df: DataFrame, counts: Sequence[str]) -> DataFrame:
    return stored_df.select(
        *HISTORY_INPUTS, *(F.col(name).alias(f"old_{name}") for name in counts)
    )


def _undercount(column_name: str) -> Column:
    return F.col(column_name) - F.col(f"old_{column_name}")
