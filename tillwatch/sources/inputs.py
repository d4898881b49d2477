"""Batch and streaming readers for the input tables in a data directory, using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.sources.folders import get_file_size

RAW_TRANSACTIONS = "raw_transactions"
SILVER_HISTORY = "silver_history"
SCORED_TRANSACTIONS = "scored_transactions"
SCORED_FEED = "scored_feed"
WATCHLISTS = "watchlists"
LOAD_RUNS = "load_runs"

INPUT_SCHEMAS = {
    RAW_TRANSACTIONS: schemas.RAW,
    SILVER_HISTORY: schemas.SILVER,
    SCORED_TRANSACTIONS: schemas.SCORED,
    SCORED_FEED: schemas.SCORED,
    WATCHLISTS: schemas.WATCHLISTS,
    LOAD_RUNS: schemas.LOAD_RUNS,
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at a path, oldest first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if get_file_size(spark, path) is not None:
        # The file source requires a directory or glob, so convert a single file's path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


@dataclass(frozen=True)
class InputTables:
    """Reader for a directory containing a `<table>.parquet` file or subdirectory for each input table."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def stream(self, table_name: str, files_per_batch: int | None = None) -> DataFrame:
        return read_parquet_stream(
            self.spark,
            self.path(table_name),
            INPUT_SCHEMAS[table_name],
            files_per_batch,
        )

    @property
    def raw(self) -> DataFrame:
        return self.read(RAW_TRANSACTIONS)

    @property
    def history(self) -> DataFrame:
        return self.read(SILVER_HISTORY)

    @property
    def scored(self) -> DataFrame:
        return self.read(SCORED_TRANSACTIONS)

    @property
    def feed(self) -> DataFrame:
        return self.read(SCORED_FEED)

    @property
    def watchlists(self) -> DataFrame:
        return self.read(WATCHLISTS)

    @property
    def load_runs(self) -> DataFrame:
        return self.read(LOAD_RUNS)
