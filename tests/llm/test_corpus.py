"""Test fold assignment and size-limited sampling of classifier training data."""

import zlib

from tests.llm.support import create_documents_df, labels
from tests.support import rows_of
from tillwatch.llm.corpus import SampleLimits, in_fold


def test_assigns_folds_by_doc_id_crc32(spark):
    ids = [None, *range(-5, 20)]
    actual = dict(
        rows_of(
            create_documents_df(spark, [(doc_id, "") for doc_id in ids]).select(
                "doc_id", in_fold(4, 2)
            )
        )
    )
    assert actual == {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2
        for doc_id in ids
    }


def test_sample_respects_limits_and_deduplicates_labelled_documents(spark):
    docs_df = create_documents_df(
        spark, [(i % 30, "x" * 10) for i in range(60)] + [(None, "x")]
    )
    labels_df = labels(
        spark, [(None, 1), (0, None), (1, 0), *((doc_id, 1) for doc_id in range(1, 99))]
    )
    assert sorted(rows_of(SampleLimits().draw(docs_df, labels_df))) == [
        (doc_id, 1, "x" * 10) for doc_id in range(1, 30)
    ]
    assert SampleLimits(most_documents=7).draw(docs_df, labels_df).count() == 7
    assert SampleLimits(most_bytes=45).draw(docs_df, labels_df).count() == 4
