"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir, get_physical_plan

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "score kept carried training label words n_words row block node digest length start ids findings seeds".split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def sliding_windows(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def random_text(seed: int | str, n_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


# Null, empty, blank and very long texts, unusual whitespace, a duplicate row, and null IDs.
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-2, "ÄPFEL äpfel no break 😀 \x00 İ x\r\nOne one ONE " + "z" * 70_000),
    (-1, random_text("long", 30_000)),
    *[(2**62, random_text("twice", 70))] * 2,
    (None, random_text("twice", 70)),
    (None, None),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows, with dummy columns to expose name collisions."""
    ids, texts = list(zip(*rows)) or [(), ()]
    df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash"))
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    ids, values = list(zip(*rows)) or [(), ()]
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "label": pa.array(values, pa.int32())}
        )
    )


def read_sample_rows(scale: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop", get_physical_plan(df)
    )
