"""Cross-document substring deduplication with a count-min sketch prefilter.

Each text block builds a sketch of its windows, and the sketches are merged by summing their counters (Cormode and
Muthukrishnan, 2005). The merged sketch never underestimates a window's document frequency, so a window with an
estimate of 1 can be safely skipped. Only the rest are grouped exactly, by a 128-bit digest of their words. The
sketch is sized to the corpus and stays distributed, so the filter is equally selective at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tillwatch.llm.blocks import TextBlocks
from tillwatch.llm.corpus import select_texts, extend_schema_with_passthrough
from tillwatch.llm.kernels.repeats import DIGEST_DTYPE, WindowSketch

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    sketch_depth: int = 3,
    counters_per_update: int = 8,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, and windows are matched against the original input.
    The result has the remaining `text` with its layout intact, `n_words`, `n_removed`, and the `removed` spans
    as word positions (end exclusive). The sketch settings affect performance but never the result.

    Null, empty and short texts are returned unchanged. Duplicates within a document, or between rows with the
    same id, are kept. A null id sorts last.
    """
    if min(window, sketch_depth, counters_per_update) < 1:
        raise ValueError("the window and the sketch settings must be at least 1")
    texts = select_texts(documents, carry)
    blocks = TextBlocks(texts)
    # The minimizer changes about once every quarter window.
    estimated_updates = blocks.total_words * 4 // (window + 3) + 1
    sketch = WindowSketch(
        window, sketch_depth, (estimated_updates * counters_per_update).bit_length()
    )
    merged_sketch = blocks.tally(sketch.updates, estimated_updates * sketch_depth)
    min_doc_ids = blocks.tally(
        sketch.suspects,
        blocks.total_words // 2,
        np.minimum,
        DIGEST_DTYPE,
        given=[merged_sketch],
    )
    return blocks.map(
        sketch.cut,
        extend_schema_with_passthrough(_RESULT_SCHEMA, texts),
        [merged_sketch, min_doc_ids],
    )
