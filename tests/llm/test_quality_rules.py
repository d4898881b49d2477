"""Test text quality metrics against a pure Python reference, and the rules learned from those metrics."""

import re
from collections import Counter

import numpy as np

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    create_documents_df,
    labels,
    random_text,
    read_sample_rows,
    split,
    sliding_windows,
)
from tests.support import assert_same_rows, get_data_dir, get_physical_plan, rows_of
from tillwatch.llm import queries
from tillwatch.llm.quality_rules import (
    apply_rules,
    fit_sequential_covering,
    learn_rules,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(rows):
    for doc_id, text in rows:
        words, lines = split(text), [
            line for line in (text or "").split("\n") if split(line)
        ]
        ngram_counts = Counter(sliding_windows(words, 5))
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(sliding_windows(words, 5))
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
        symbols, base_failed = re.findall("[#*$%&|<>]", text or ""), len(
            words
        ) < 10 or 5 * len(repeated_positions) > len(words)
        yield doc_id, len(words), len("".join(words)), len(symbols), len(lines) - len(
            set(lines)
        ), len(repeated_positions), base_failed


def test_edge_case_metrics_match_brute_force(spark):
    repeated_phrase = "a b c d e"
    texts = [
        "a\na\n a\n \n \na\r\n#<>",
        "x " * 6,
        *(
            f"{repeated_phrase} {random_text(0, gap)} {repeated_phrase}"
            for gap in (39, 40)
        ),
    ]
    rows = EDGE_CASE_ROWS + list(
        enumerate(texts + [random_text(length, length, 2) for length in range(30)])
    )
    evaluated_df = apply_rules(create_documents_df(spark, rows), [])
    assert_same_rows(
        rows_of(evaluated_df.select(*METRIC_COLUMNS, ~evaluated_df.kept)),
        [(*row, row[-1]) for row in brute_force_quality_metrics(rows)],
    )


def test_filters_sample_corpus_with_high_accuracy(spark):
    evaluated_df = queries.quality_rules(spark, get_data_dir("sf0.01"))
    assert_native_plan(evaluated_df)
    assert "Exchange" not in get_physical_plan(evaluated_df)
    actual = evaluated_df.collect()
    assert_same_rows(
        [row[:7] for row in actual],
        brute_force_quality_metrics(
            read_sample_rows("sf0.01", "documents", "doc_id", "text")
        ),
    )
    quality_by_id = dict(read_sample_rows("sf0.01", "labels", "doc_id", "quality"))
    eligible_rows = [
        row for row in actual if row.doc_id in quality_by_id and not row.base_failed
    ]
    assert (
        np.mean([row.kept == quality_by_id[row.doc_id] for row in eligible_rows]) > 0.98
    )
    assert all(
        row.kept
        for row in actual
        if not row.base_failed and row.n_symbols == 0 and row.n_words > 50
    )


def test_recovers_ground_truth_rules_from_noisy_labels():
    def generate_dataset(seed):
        features = dict(zip("abcd", np.random.default_rng(seed).random((4, 3_000))))
        return features, (features["a"] > 0.9) | (features["b"] <= 0.3) & (
            features["c"] > 0.6
        )

    train_features, train_labels = generate_dataset(0)
    rules = fit_sequential_covering(
        train_features,
        train_labels ^ (np.arange(len(train_labels)) % 50 == 1),
        least_cover=3,
    )
    test_features, test_labels = generate_dataset(1)
    assert (
        len(rules) <= 8
        and np.mean(
            np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
        )
        > 0.98
    )


def test_learned_rules_report_rejection_reason_for_unlabelled_documents(spark):
    rows = EDGE_CASE_ROWS + [
        (n, random_text(n, 20 + n).replace("w", "|" if n % 4 == 0 else "w"))
        for n in range(80)
    ]
    docs_df = create_documents_df(spark, rows)
    rules = learn_rules(
        docs_df,
        labels(spark, [(-5, 1), (-4, None), *((n, int(n % 4 > 0)) for n in range(40))]),
    )
    reasons = dict(rows_of(apply_rules(docs_df, rules).select("doc_id", "rejected_by")))
    assert [reasons[n] for n in range(40, 80)] == [
        "symbols_per_word > 0.5",
        None,
        None,
        None,
    ] * 10


def test_handles_empty_inputs(spark):
    assert learn_rules(create_documents_df(spark, []), labels(spark, [])) == []
    assert apply_rules(create_documents_df(spark, []), []).collect() == []
