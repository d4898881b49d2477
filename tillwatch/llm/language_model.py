"""Score texts with a backoff n-gram language model trained on the corpus and represented as a weighted automaton.

The representation follows Allauzen, Mohri and Roark (2003). The model keeps every n-gram in the training data, so
it grows with the corpus and stays distributed: each block of texts fetches the counts for its own n-grams and
builds only the states and arcs it can reach.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.blocks import TextBlocks
from tillwatch.llm.corpus import select_texts
from tillwatch.llm.kernels.automaton import (
    DirichletSmoothing,
    gram_entries,
    score_block,
)

_SCORE_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, unigram_score double, score double"


def score_with_ngrams(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
) -> DataFrame:
    """Train an n-gram model on the documents where `is_training` is true, then score all documents.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. `score` is the log10
    probability of a text under the model, and `unigram_score` under a unigram model with add-one smoothing.
    `n_known` counts how many of its `n_tokens` are in the training vocabulary, `train_tokens` is the total number
    of training tokens, and `perplexity` is per token.

    A null or empty text consists of the end token only. Rows where `is_training` is null are scored but not used
    for training. Duplicate rows each count in training and each get a result. IDs, including nulls, are passed
    through unchanged. Without training data, every token is out of vocabulary and scores 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    flagged_texts = select_texts(
        documents.withColumn("training", is_training.eqNullSafe(True)), ["training"]
    )
    blocks = TextBlocks(flagged_texts.select("doc_id", "text", "carried.*"))
    ngram_counts = [
        blocks.tally(partial(gram_entries, n), blocks.total_words)
        for n in range(1, order + 1)
    ]
    vocab_size, train_tokens = ngram_counts[0].summary()
    scored = blocks.map(
        partial(score_block, train_tokens + vocab_size + 1, smoothing),
        _SCORE_SCHEMA,
        ngram_counts,
    )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return scored.withColumns(
        {"train_tokens": F.lit(train_tokens).cast("long"), "perplexity": perplexity}
    )
