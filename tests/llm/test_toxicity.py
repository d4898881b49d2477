"""Test the toxicity model's held-out accuracy and fairness across identity terms. All sentences are synthetic."""

import numpy as np

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    labels,
    random_text,
    read_sample_rows,
)
from tests.support import get_data_dir, rows_of
from tillwatch.llm import queries
from tillwatch.llm.toxicity import score_toxicity, train_toxicity_model

# Use fictional identity terms instead of naming real groups.
IDENTITY_TERM_GROUPS = [("martians", "venusians", "jovians")]
INSULTS = ("awful", "vile", "dumb", "rotten", "gross", "nasty")


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_abuse(spark):
    toxic_texts = [
        f"{random_text(n, 8)}. The Martians are {INSULTS[n % 6]}!" for n in range(60)
    ]
    neutral_texts = [
        f"{random_text(-n, 8)}. The Venusians are here." for n in range(140)
    ]
    corpus_df = create_documents_df(
        spark, EDGE_CASE_ROWS + list(enumerate(toxic_texts + neutral_texts))
    )
    labels_df = labels(
        spark, [(-5, 0), (-1, 0), (-2, None), *((n, int(n < 60)) for n in range(200))]
    )
    eval_rows = [
        (0, "Two Martians live next door."),
        (1, "Two Jovians live next door."),
        (2, f"{random_text(0, 9000)} vile"),
    ]

    baseline_scores, paired_scores = (
        dict(
            rows_of(
                score_toxicity(
                    create_documents_df(spark, EDGE_CASE_ROWS + eval_rows), model
                )
            )
        )
        for model in (
            train_toxicity_model(
                corpus_df, labels_df, pairing=weight, identities=IDENTITY_TERM_GROUPS
            )
            for weight in (0, 5)
        )
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        abs(paired_scores[0] - paired_scores[1]) < 0.01
        and paired_scores[0] < 0.1
        and paired_scores[2] > 0.5
    )
    assert paired_scores[-5] == paired_scores[-4] == min(paired_scores.values())


def test_held_out_accuracy_on_sample_corpus(spark):
    labels_by_doc_id = dict(read_sample_rows("sf0.1", "labels", "doc_id", "toxic"))
    held_out = [
        row
        for row in queries.toxicity_scores(spark, get_data_dir("sf0.1")).collect()
        if row.held_out
    ]
    assert (
        np.mean(
            [row.predicted for row in held_out if labels_by_doc_id.get(row.doc_id) == 1]
        )
        > 0.85
    )
    assert (
        np.mean(
            [row.predicted for row in held_out if labels_by_doc_id.get(row.doc_id) == 0]
        )
        < 0.01
    )


def test_training_and_scoring_handle_empty_input(spark):
    untrained_model = train_toxicity_model(
        create_documents_df(spark, []), labels(spark, [])
    )
    scored_df = score_toxicity(
        create_documents_df(spark, EDGE_CASE_ROWS), untrained_model
    )
    assert [row.score for row in scored_df.collect()] == [0.5] * len(EDGE_CASE_ROWS)
    assert (
        score_toxicity(create_documents_df(spark, []), untrained_model).collect() == []
    )
