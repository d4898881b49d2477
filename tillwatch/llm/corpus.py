"""Shared corpus utilities for reading tables, mapping over texts, materializing results and sampling training data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.kernels.arrays import map_chunks
from tillwatch.session import session_defaults
from tillwatch.sources.folders import stage

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# A materialized result no longer needs its shuffle files, so clean them up as soon as it is written.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage, where it survives executor loss, and read it back."""
    with session_defaults(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return stage(df)


def select_texts(documents: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select `doc_id` and `text`, plus a `carried` struct if `carry` lists any passthrough columns."""
    passthrough = [F.struct(*carry).alias("carried")] if carry else []
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *passthrough
    )


def extend_schema_with_passthrough(schema: str, texts: DataFrame) -> str:
    """Append the `carried` column to a DDL schema if it is present in `texts`."""
    return (
        f"{schema}, {texts.select('carried').schema.toDDL()}"
        if "carried" in texts.columns
        else schema
    )


def map_texts(
    texts: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = 1 << 19,
) -> DataFrame:
    """Apply a kernel to chunks of whole rows. Small chunks keep its arrays in the CPU cache."""
    return texts.mapInArrow(partial(map_chunks, kernel, chunk_bytes), schema)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null becomes an empty array."""
    normalised = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), "\t\n\v\f\r", text
    )
    return F.array_remove(F.split(F.coalesce(normalised, F.lit("")), " "), "")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `n_folds` equal folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a classifier's training sample. Documents are selected in `doc_id` hash order."""

    most_documents: int = 10_000
    most_bytes: int = 40_000_000

    def draw(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """Sample labelled documents and return their `doc_id`, `text` and `label`.

        `labels` must have `doc_id` and `label` columns. Rows with a null id or label are dropped. Duplicate ids
        are deduplicated by taking the maximum label and text.
        """
        texts = select_texts(documents)
        labelled = labels.select("doc_id", "label").dropna()
        labelled = labelled.groupBy("doc_id").agg(
            F.max("label").cast("int").alias("label")
        )
        order = [F.xxhash64("doc_id"), "doc_id"]
        selected = (
            labelled.join(texts.select("doc_id").distinct(), "doc_id")
            .orderBy(*order)
            .limit(self.most_documents)
        )
        sample = texts.join(F.broadcast(selected), "doc_id")
        sample = materialize(
            sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        )

        remaining_bytes = self.most_bytes
        excluded_ids = []
        for doc_id, size in (
            sample.select("doc_id", F.zeroifnull(F.octet_length("text")))
            .orderBy(*order)
            .collect()
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
            else:
                excluded_ids.append(doc_id)
        return (
            sample.filter(f"doc_id NOT IN ({', '.join(map(str, excluded_ids))})")
            if excluded_ids
            else sample
        )
