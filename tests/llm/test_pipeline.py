"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMN_NAMES, random_text
from tillwatch.llm.corpus import TABLE_SCHEMAS, read_table, materialize

PASSAGE = random_text("passage", 60)
QUESTION = random_text("question", 12)
CLEAN_DOCS = [(i, random_text(i, 100)) for i in range(30)] + [
    (30, random_text(30, 30_000)),
    (None, random_text("no id", 40)),
]
LOW_QUALITY_DOCS = [
    (40 + i, random_text(i, 50).replace(" ", " | ")) for i in range(10)
] + [(50, None), (51, "")]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (60, CLEAN_DOCS[1][1]),
    (61, CLEAN_DOCS[2][1] + " and more"),
]
SHARED_PASSAGE_DOCS = [
    (70, f"{random_text(70, 90)} {PASSAGE}"),
    (71, f"{PASSAGE}\n{random_text(71, 90)}"),
    (72, PASSAGE),
]
CONTAMINATED_DOCS = [(80, f"{random_text(80, 50)} {QUESTION.upper()}")]


def test_each_stage_drops_expected_documents(spark, tmp_path):
    ids, texts = zip(
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
        *SHARED_PASSAGE_DOCS,
        *CONTAMINATED_DOCS,
    )
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "source": [f"site {doc_id}" for doc_id in ids],
        },
        "labels": {
            "doc_id": [*range(20), *range(40, 47)],
            "quality": pa.array([1] * 20 + [0] * 7, pa.int32()),
        },
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    docs_df = read_table(spark, str(tmp_path), "documents")
    stage_outputs = []
    schema = docs_df.schema
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == schema
        docs_df = materialize(
            stage(
                spark,
                docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(0))),
                str(tmp_path),
            )
        )
        stage_outputs.append(docs_df.collect())

    clean_ids = [doc_id for doc_id, _ in CLEAN_DOCS]
    for rows, extra_ids in zip(
        stage_outputs,
        ([0, 60, 61, 70, 71, 72, 80], [70, 71, 72, 80], [70, 71, 80], [70, 71]),
    ):
        assert sorted((row.doc_id for row in rows), key=str) == sorted(
            clean_ids + extra_ids, key=str
        )
    final_docs = {row.doc_id: row for row in stage_outputs[3]}
    assert all(
        final_docs[doc_id] == (doc_id, text, None, f"site {doc_id}", None)
        for doc_id, text in CLEAN_DOCS + SHARED_PASSAGE_DOCS[:1]
    )
    assert final_docs[71] == (
        71,
        random_text(71, 90),
        None,
        "site 71",
        len(random_text(71, 90)),
    )
    assert {segment.doc_id for segment in stage_outputs[4]} == final_docs.keys()


def test_handles_empty_inputs(spark, tmp_path):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
