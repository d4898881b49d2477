"""Counts and shares that tell junk from prose, computed within each row by built-in functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns
from tillwatch.llm.corpus import select_texts, split_words

_SYMBOL = r"[#*$%&|<>]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_REPEAT_WINDOW = 5

# Each share is one count divided by another.
RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
}


def compute_text_statistics(
    documents: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """`doc_id`, the `SHARES` and these counts, all 0 for a null or empty text:

    - `n_words`, the stretches between ASCII white space, and `word_chars`, the code points in them;
    - `n_symbols`, the characters among #*$%&|<>;
    - `n_lines` that hold a word, and `n_dup_lines`, those of them that equal an earlier one;
    - `n_repeat_words`, the words within any run of five that the text holds more than once;
    - `n_doubled_words`, those that equal the word before.
    """
    text, words, windows, lines = map(F.col, ("text", "words", "windows", "lines"))
    last_start = F.greatest(F.size(words) - (_REPEAT_WINDOW - 1), F.lit(0))

    def window_hash(first: Column, at: Column) -> Column:
        return F.xxhash64(
            first, *(words[at + step] for step in range(1, _REPEAT_WINDOW))
        )

    # Each array gets a projection of its own, so that the functions that index it don't build it anew.
    rows = select_texts(documents, carry).withColumn("words", split_words(text))
    rows = rows.withColumn(
        "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
    )
    rows = rows.withColumn(
        "windows", F.transform(F.slice(words, 1, last_start), window_hash)
    )
    placed = F.sort_array(
        F.transform(
            windows, lambda window, at: F.struct(*alias_columns(window=window, at=at))
        )
    )
    rows = rows.withColumn(
        "ordered", F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed)
    )

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.array_size(lines) - F.array_size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("ordered")),
        "n_lines": F.array_size(lines),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, at: word == F.get(words, at - 1))
        ),
    }
    counts = {
        name: F.coalesce(count, F.lit(0)).cast("long") for name, count in counts.items()
    }
    counted = rows.select(
        "doc_id", *alias_columns(**counts), *(["carried"] if carry else [])
    )
    shares = {
        name: F.col(part) / F.greatest(whole, F.lit(1))
        for name, (part, whole) in RATIO_FEATURES.items()
    }
    return counted.withColumns(shares)


def _count_repeated_words(ordered: Column) -> Column:
    """Among windows in order of their hashes, a repeated one stands next to its twin."""

    def has_twin(entry: Column, at: Column) -> Column:
        return (entry.window == F.get(ordered, at - 1).window) | (
            entry.window == F.get(ordered, at + 1).window
        )

    starts = F.filter(ordered, has_twin)["at"]
    covered = F.transform(
        starts, lambda start: F.sequence(start, start + _REPEAT_WINDOW - 1)
    )
    return F.array_size(F.array_distinct(F.flatten(covered)))
