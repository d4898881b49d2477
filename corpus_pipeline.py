"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except
the last returns the five columns of the `documents` table; extra input columns are dropped, and all columns are
nullable. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import filter_without_pushdown
from tillwatch.llm.corpus import read_table
from tillwatch.llm.decontamination import find_benchmark_overlap
from tillwatch.llm.near_duplicates import group_near_duplicates
from tillwatch.llm.quality_rules import apply_rules
from tillwatch.llm.queries import pack_with_checksums, learn_rules_from_labels
from tillwatch.llm.substrings import remove_repeated_passages
from tillwatch.sources.folders import new_folder, staging_scope, write_parquet

_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules learned from the labelled documents in `sf_dir`.

    Null and empty texts are dropped. Duplicate rows and rows with a null ID are evaluated like any other row.
    """
    evaluated_df = apply_rules(
        docs, learn_rules_from_labels(spark, sf_dir), carry=_COLUMNS
    )
    return filter_without_pushdown(evaluated_df, F.col("kept")).select("carried.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row for the smallest `doc_id` in each near-duplicate group.

    Documents with no words and rows with a null ID belong to no group and are retained.
    """
    docs = docs.select(_COLUMNS)
    retained_ids_df = group_near_duplicates(docs).filter("kept").select("doc_id")
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy(*_COLUMNS[1:]))
    deduped_df = (
        docs.filter(F.isnotnull("doc_id"))
        .withColumn("copy", row_num)
        .filter("copy = 1")
        .drop("copy")
    )
    return deduped_df.join(retained_ids_df, "doc_id", "left_semi").unionByName(
        docs.filter(F.isnull("doc_id"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents left with no words.

    `n_chars` is recomputed for modified texts. All other rows, including null and empty texts, are unchanged.
    """
    deduped_df = remove_repeated_passages(docs, carry=_COLUMNS[2:])
    is_unchanged = F.col("n_removed") == 0
    n_chars = (
        F.when(is_unchanged, F.col("carried.n_chars"))
        .otherwise(F.length("text"))
        .alias("n_chars")
    )
    remaining_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return remaining_df.select(
        "doc_id", "text", "carried.lang", "carried.source", n_chars
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram, or an entire shorter item, from the benchmark in `sf_dir`.

    Null and empty texts are retained.
    """
    overlap_df = find_benchmark_overlap(
        docs, read_table(spark, sf_dir, "benchmark"), carry=_COLUMNS
    )
    return overlap_df.filter(F.size("hit_words") == 0).select("carried.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into segments and assign each a sequence and offset. A null text yields only the EOS token."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", drop_junk),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`.

    Each stage's output is written to the cluster's shared directory and read back. These outputs are retained;
    a stage's staging files are released as soon as it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        with staging_scope(spark):
            output_df = stage(spark, docs, sf_dir)
            write_parquet(output_df, f"{output_dir}/{name}")
        docs = spark.read.schema(output_df.schema).parquet(f"{output_dir}/{name}")
    return docs
