"""Queries that write the raw, silver and gold tables, by full rebuild or incremental load.

Incremental loads bootstrap any missing `warehouse` tables from the silver history.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.medallion import loader
from tillwatch.medallion.features import HISTORY_FEATURES
from tillwatch.medallion.gold import append_gold_with_full_history, rebuild_gold
from tillwatch.medallion.quality import query_catalog_layer_totals
from tillwatch.medallion.rules import Watchlists
from tillwatch.medallion.silver import append_silver, rebuild_silver
from tillwatch.sources.folders import stage
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.warehouse import Warehouse


def raw_load_runs(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Replay the logged load requests into the raw table and count the rows loaded and retained per request."""
    inputs = InputTables(spark, data_dir)
    requests = loader.read_requests(inputs.load_runs, inputs.raw)
    return loader.ingest_requests(
        requests, inputs.raw, Warehouse.at(spark, warehouse).raw
    )


def silver_full_rebuild(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the silver table from all raw records that have a valid amount and timestamp."""
    return rebuild_silver(
        InputTables(spark, data_dir).raw, Warehouse.at(spark, warehouse).silver
    )


def gold_full_rebuild(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the gold mart with the features, flags and rule verdicts for the full silver history."""
    inputs = InputTables(spark, data_dir)
    return rebuild_gold(
        inputs.history,
        Watchlists(inputs.watchlists),
        Warehouse.at(spark, warehouse).gold,
    )


def medallion_full_refresh(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild silver from all raw records, then gold from silver, and return the gold rows."""
    inputs = InputTables(spark, data_dir)
    tables = Warehouse.at(spark, warehouse)
    return loader.refresh(inputs.raw, Watchlists(inputs.watchlists), tables, reset=True)


def silver_incremental_append(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append to silver the raw records ingested after its high-water mark, and return the new rows."""
    inputs = InputTables(spark, data_dir)
    silver = Warehouse.at(spark, warehouse).silver
    if not silver.exists():
        silver.replace(inputs.history)
    return append_silver(inputs.raw, silver)


def medallion_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally load new raw records into silver and then gold, and return the new gold rows."""
    inputs = InputTables(spark, data_dir)
    tables = Warehouse.at(spark, warehouse)
    watchlists = Watchlists(inputs.watchlists)
    loader.adopt_history(inputs.history, watchlists, tables)
    return loader.refresh(inputs.raw, watchlists, tables)


def gold_append_full_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Like `medallion_incremental_refresh`, but compute each new row's features from all loads up to its own."""
    inputs = InputTables(spark, data_dir)
    tables = Warehouse.at(spark, warehouse)
    watchlists = Watchlists(inputs.watchlists)
    loader.adopt_history(inputs.history, watchlists, tables)
    append_silver(inputs.raw, tables.silver)
    return append_gold_with_full_history(tables.silver, watchlists, tables.gold)


def medallion_named_tables(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Register silver and gold in the catalog and query their per-load totals after a bootstrap, an append and a reset."""
    inputs = InputTables(spark, data_dir)
    tables = Warehouse.at(spark, warehouse)
    watchlists = Watchlists(inputs.watchlists)
    steps = {
        "start": partial(loader.adopt_history, inputs.history),
        "append": partial(loader.refresh, inputs.raw),
        "reset": partial(loader.refresh, inputs.raw, reset=True),
    }
    table_names, snapshots = tables.expose(), []
    for step_name, run_step in steps.items():
        run_step(watchlists, tables)
        totals_df = query_catalog_layer_totals(
            spark, table_names["silver"], table_names["gold"]
        )
        snapshots.append(stage(totals_df.select(F.lit(step_name).alias("stage"), "*")))
    return reduce(DataFrame.unionByName, snapshots)


def medallion_run_requests(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Replay all logged reset and append requests, and return the features from the final gold mart."""
    inputs = InputTables(spark, data_dir)
    tables = Warehouse.at(spark, warehouse)
    requests = loader.read_requests(inputs.load_runs, inputs.raw)
    loader.run_requests(requests, inputs.raw, Watchlists(inputs.watchlists), tables)
    key_cols = (
        "transaction_id",
        "ingested_at",
        "transaction_timestamp",
        "amount_clean",
    )
    return tables.gold.read().select(*key_cols, *HISTORY_FEATURES, "sql_baseline_flag")
