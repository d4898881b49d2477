"""Test the n-gram automaton's scores against a direct implementation of the smoothing formula."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lower,
    random_text,
    read_sample_rows,
    split,
)
from tests.support import assert_same_rows, get_data_dir, rows_of
from tillwatch.llm import queries
from tillwatch.llm.kernels.automaton import DirichletSmoothing
from tillwatch.llm.language_model import score_with_ngrams

START, END = object(), object()


def brute_force_ngram_scores(rows, is_training, order, smoothing=DirichletSmoothing()):
    def extract_ngrams(text):
        tokens = [START, *split(lower(text)), END]
        return [
            (tuple(tokens[max(i - order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    ngram_counts = Counter()
    context_counts = Counter()
    for history, token in (
        ngram
        for doc_id, text in rows
        if is_training(doc_id)
        for ngram in extract_ngrams(text)
    ):
        for start in range(len(history) + 1):
            ngram_counts[history[start:], token] += 1
            context_counts[history[start:]] += 1
    unigram_denominator = (
        context_counts[()] + sum(not history for history, _ in ngram_counts) + 1
    )

    def compute_probability(history, token):
        if not history:
            return (ngram_counts[(), token] + 1) / unigram_denominator
        backoff_prob = compute_probability(history[1:], token)
        prior = smoothing.strength * context_counts[history] ** smoothing.growth
        return (
            (ngram_counts[history, token] + prior * backoff_prob)
            / (context_counts[history] + prior)
            if context_counts[history]
            else backoff_prob
        )

    for doc_id, text in rows:
        ngrams = extract_ngrams(text)
        n_known = sum(ngram_counts[(), token] > 0 for _, token in ngrams)
        base_score = sum(
            math.log10(compute_probability((), token)) for _, token in ngrams
        )
        score = sum(math.log10(compute_probability(*ngram)) for ngram in ngrams)
        yield doc_id, is_training(doc_id), len(
            ngrams
        ), n_known, base_score, score, context_counts[()]


@pytest.mark.parametrize(
    "order, smoothing",
    [(1, DirichletSmoothing()), (4, DirichletSmoothing(strength=2, growth=0))],
)
def test_edge_case_scores_match_brute_force_across_blocks(
    spark, small_blocks, order, smoothing
):
    rows = EDGE_CASE_ROWS + [
        (i, random_text(i % 25, i * 7, 3 + i % 9)) for i in range(40)
    ]
    scored_df = score_with_ngrams(
        create_documents_df(spark, rows), F.col("doc_id") % 3 != 0, order, smoothing
    ).drop("perplexity")
    expected = brute_force_ngram_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 != 0, order, smoothing
    )
    assert_same_rows(rows_of(scored_df), expected)


def test_sample_scores_match_brute_force_and_beat_unigrams_on_holdout(spark):
    scored_df = queries.ngram_scores(spark, get_data_dir("sf0.01"))
    metric_columns = ["n_tokens", "n_known", "base_score", "score", "train_tokens"]
    actual = rows_of(scored_df.select("doc_id", ~F.col("held_out"), *metric_columns))
    rows = read_sample_rows("sf0.01", "documents", "doc_id", "text")
    assert_same_rows(
        actual,
        brute_force_ngram_scores(
            rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2, 3
        ),
    )
    assert (
        sum(
            score - base_score
            for _, is_training, _, _, base_score, score, _ in actual
            if not is_training
        )
        > 0
    )


def test_handles_empty_training_set_and_empty_input(spark):
    [untrained_row] = score_with_ngrams(
        create_documents_df(spark, [(1, "a b")]), F.lit(False), 2
    ).collect()
    assert (untrained_row.n_tokens, untrained_row.n_known, untrained_row.score) == (
        3,
        0,
        0,
    )
    assert (
        score_with_ngrams(create_documents_df(spark, []), F.lit(True), 2).collect()
        == []
    )
