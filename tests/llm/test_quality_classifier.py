"""Test the attention-based quality classifier: gradients, passage attention and held-out accuracy."""

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    labels,
    random_text,
    read_sample_rows,
)
from tests.support import get_data_dir
from tillwatch.llm import queries
from tillwatch.llm.kernels.attention import FEATURE_COUNT
from tillwatch.llm.quality_classifier import score_quality, train_quality_network


@pytest.fixture
def untrained(spark):
    return train_quality_network(create_documents_df(spark, []), labels(spark, []))


def test_gradients_match_finite_differences(untrained):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, FEATURE_COUNT))
    offsets = np.array([0, 1, 5, 9])
    targets = np.array([1, 0, 1])
    untrained.weights["output"] += rng.normal(size=untrained.weights["output"].shape)

    def compute_loss():
        return -np.log(
            np.abs(1 - targets - untrained.forward(features, offsets).score)
        ).mean()

    for name, gradient in untrained.gradients(features, offsets, targets).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        untrained.weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_attention_identifies_corrupted_passage(spark):
    def generate_text(doc_id):
        passages = [random_text(f"{doc_id} {i}", 64) for i in range(12)]
        if doc_id % 2:
            passages[doc_id % 12] = passages[doc_id % 12].replace("w", "#")
        return " ".join(passages)

    docs_df = create_documents_df(
        spark,
        EDGE_CASE_ROWS + [(doc_id, generate_text(doc_id)) for doc_id in range(120)],
    )
    network = train_quality_network(
        docs_df,
        labels(spark, [(-5, 1), *((n, 1 - n % 2) for n in range(80))]),
        steps=200,
    )
    scored_rows = score_quality(docs_df, network).collect()
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    for row in (row for row in scored_rows if row.doc_id in range(80, 120)):
        assert (
            row.score < 0.3 and row.key_passage == row.doc_id % 12
            if row.doc_id % 2
            else row.score > 0.7
        )


def test_held_out_accuracy_on_sample_corpus(spark):
    quality_by_id = dict(read_sample_rows("sf0.01", "labels", "doc_id", "quality"))
    held_out_rows = [
        row
        for row in queries.quality_scores(spark, get_data_dir("sf0.01")).collect()
        if row.held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if quality_by_id.get(row.doc_id) == label
                ]
            )
            >= 0.9
        )


def test_handles_empty_training_set_and_empty_input(spark, untrained):
    assert {
        row.score
        for row in score_quality(
            create_documents_df(spark, EDGE_CASE_ROWS), untrained
        ).collect()
    } == {0.5}
    assert score_quality(create_documents_df(spark, []), untrained).collect() == []
