"""Ingestion of raw CSV and JSON Lines files. All values are read as unmodified strings."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.sources.tables import Table

# RFC 4180 with a header row. An unquoted empty field is null; a quoted one is an empty string.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Spark's null marker defaults to the empty string. Use Unicode noncharacters, which shouldn't occur in input data.
    "nullValue": "\uffff\ufffe",
}
READ_OPTIONS = {"csv": CSV_OPTIONS, "json": {}, "parquet": {}}


def read_raw_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read a directory with the raw schema, failing fast on a malformed record or mismatched header."""
    options = {**READ_OPTIONS[file_format], "mode": "FAILFAST"}
    return spark.read.load(path, file_format, schemas.RAW, **options)


def ingest_files(paths_by_format: Mapping[str, str], table: Table) -> DataFrame:
    """Append each directory's records to the table, tagged with `file_format`, and return the written rows."""
    raw_dfs = [
        read_raw_files(table.spark, path, file_format).withColumn(
            "file_format", F.lit(file_format)
        )
        for file_format, path in paths_by_format.items()
    ]
    return table.append(reduce(DataFrame.unionByName, raw_dfs))
