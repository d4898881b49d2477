"""Predefined corpus jobs. Each takes a Spark session and an input directory, and processes the whole corpus.

Long values are replaced with digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns
from tillwatch.llm.chat import ChatTemplate, format_conversations
from tillwatch.llm.corpus import in_fold, read_table, split_words
from tillwatch.llm.decontamination import find_benchmark_overlap
from tillwatch.llm.language_model import score_with_ngrams
from tillwatch.llm.licenses import scan_licenses, train_license_model
from tillwatch.llm.near_duplicates import group_near_duplicates
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.quality_classifier import score_quality, train_quality_network
from tillwatch.llm.quality_rules import Rule, apply_rules, learn_rules
from tillwatch.llm.reply_trees import to_reply_chains
from tillwatch.llm.substrings import remove_repeated_passages
from tillwatch.llm.toxicity import score_toxicity, train_toxicity_model

_TOKENIZER_FILE = "word_bpe_49k.json"
_EOS_TOKEN_ID = 1


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trigram and unigram log10 probabilities per document, holding out one seventh from training."""
    scored_df = score_with_ngrams(
        read_table(spark, data_dir, "documents"), ~in_fold(7, 2)
    )
    held_out, base_score = alias_columns(
        held_out=~F.col("training"), base_score=F.col("unigram_score")
    )
    return scored_df.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        base_score,
        "score",
        "perplexity",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and return word counts and a digest of the rest."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.concat_ws(" ", split_words(F.col("text"))), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and apply the rules learned from the quality labels."""
    evaluated_df = apply_rules(
        read_table(spark, data_dir, "documents"),
        learn_rules_from_labels(spark, data_dir),
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a quarter of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    network = train_quality_network(
        documents, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _with_prediction(score_quality(documents, network), held_out, 0.7)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarize the matching items."""
    overlap_df = find_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    digest = F.sha2(
        F.array_join(F.sort_array(F.col("items").cast("array<string>")), ","), 256
    )
    n_hit = F.size("hit_words").cast("long")
    n_items = F.size("items").cast("long")
    report_columns = alias_columns(
        n_hit=n_hit, n_items=n_items, items_sha256=digest, contaminated=n_hit > 0
    )
    return overlap_df.select("doc_id", "n_words", *report_columns)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = train_toxicity_model(
        documents, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _with_prediction(score_toxicity(documents, model), held_out, 0.5)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared license families and the number of likely notices that need review."""
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents"), train_license_model()
    )
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    report_columns = alias_columns(
        licenses=F.array_join("licenses", ","),
        probability=F.array_max(confirmed).probability,
        n_confirmed=F.size(confirmed).cast("long"),
        n_unconfirmed=(F.size("findings") - F.size(confirmed)).cast("long"),
    )
    return scanned_df.select("doc_id", "license", *report_columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def compute_conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format flat conversations, then parse the turns and loss-span text back out and return their digests."""
    conversations = format_conversations(to_reply_chains(turns), template=template)
    loss_text = F.array_join(template.read_trained("formatted", "loss_spans"), "")
    parsed_df = conversations.withColumns(
        {"turns": template.read_turns("formatted"), "trained": loss_text}
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    digests = alias_columns(
        conv_id=F.col("tree_id"),
        n_turns=F.size("turns").cast("long"),
        turns_sha256=F.sha2(F.array_join(lines, ""), 256),
        loss_chars=F.length("trained").cast("long"),
        loss_sha256=F.sha2("trained", 256),
        formatted_chars=F.length("formatted").cast("long"),
    )
    return parsed_df.select(digests)


def learn_rules_from_labels(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Learn quality rules from the labelled documents in `data_dir`."""
    return learn_rules(
        read_table(spark, data_dir, "documents"),
        _read_labels(spark, data_dir, "quality"),
    )


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the word-level tokenizer in `tokenizer_dir` (default `$TOKENIZER_DIR`) and add checksums."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE
    )
    chunks = pack_documents(
        documents, tokenizer_path, _EOS_TOKEN_ID, by_word=True
    ).withColumn("ids_crc32", F.crc32("ids"))
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def _with_prediction(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    held_out, predicted = alias_columns(
        held_out=held_out, predicted=(F.col("score") >= threshold).cast("int")
    )
    return scored_df.select(
        "doc_id",
        held_out,
        "score",
        predicted,
        *scored_df.drop("doc_id", "score").columns,
    )
