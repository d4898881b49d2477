"""Detect license notices with a paragraph classifier and confirm them against notice templates.

A multinomial logistic regression on word unigrams and bigrams predicts a license family, or an unknown class for
all other text. Scanning is a single projection of built-in functions: the weights are embedded in the query plan
as a literal hash table, so it needs no join, no shuffle and no Python on the executors.
"""

from __future__ import annotations

import json
import random
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns
from tillwatch.llm.corpus import select_texts
from tillwatch.llm.kernels.learning import Adam
from tillwatch.llm.license_notices import HARD_NEGATIVES, NOTICES

UNKNOWN = "unknown"

# Split on a blank line or a line break that ends a sentence, so a line-wrapped notice stays in one paragraph.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?][ \t\r]\n)|[ \t\r]*\n)"
_WORD_PATTERN = "[a-z0-9]+"

_EXAMPLES_PER_NOTICE = 24
_STEPS = 150
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated linear classifier. The logits for `classes` are `bias` plus the `weights` of each distinct n-gram."""

    classes: Sequence[str]
    weights: Mapping[str, Sequence[float]]
    bias: Sequence[float]
    templates: Mapping[str, Sequence[Sequence[str]]]


def train_license_model(
    notices: Mapping[str, Sequence[str]] = NOTICES,
    negative_texts: Sequence[str] = HARD_NEGATIVES,
) -> LicenseModel:
    """Train the classifier on license notices, grouped by family, and negative examples.

    The sentences are augmented by dropping words and adding surrounding text. The temperature and the bias of the
    unknown class are then calibrated on a separately generated set of augmented examples.
    """
    classes = [UNKNOWN, *notices]
    rng = random.Random(0)
    templates = {
        family: [sorted(_extract_ngrams(_words(text))) for text in texts]
        for family, texts in notices.items()
    }
    vocabulary = sorted(
        {
            ngram
            for family in templates.values()
            for template in family
            for ngram in template
        }
    )
    ngram_index = {ngram: index for index, ngram in enumerate(vocabulary)}

    def generate_dataset() -> tuple[np.ndarray, np.ndarray]:
        examples = list(_augment_examples(notices, negative_texts, rng))
        features = np.zeros((len(examples), len(vocabulary)), np.float32)
        for row, (words, _) in enumerate(examples):
            features[
                row,
                [
                    ngram_index[ngram]
                    for ngram in _extract_ngrams(words) & ngram_index.keys()
                ],
            ] = 1
        return (
            features,
            np.eye(len(classes), dtype=np.float32)[
                [classes.index(family) for _, family in examples]
            ],
        )

    weights, bias = _calibrate(*_fit(*generate_dataset()), *generate_dataset())
    return LicenseModel(
        classes,
        dict(zip(vocabulary, weights.round(4).tolist())),
        bias.round(4).tolist(),
        templates,
    )


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    least_match: float = 0.75,
) -> DataFrame:
    """Detect licenses by classifying every paragraph of every document.

    `findings` lists the paragraphs classified as a license family, with the fields `paragraph` (zero-based index),
    `family`, `probability` and `match`, the highest fraction of n-grams from any one of that family's notices that
    the paragraph contains. A finding is `confirmed` if `probability >= min_probability` and `match >= least_match`.
    `licenses` lists the confirmed families in alphabetical order. `license` is the family of the most probable
    confirmed finding, with ties going to the later paragraph, or "unknown" if there is none.

    Null and empty texts have no findings. Each row is scanned independently, including duplicates and null IDs.
    """

    def add_confirmed_flag(finding: Column) -> Column:
        is_confirmed = (finding.probability >= min_probability) & (
            finding.match >= least_match
        )
        return finding.withField("confirmed", is_confirmed)

    paragraphs = F.split(
        F.lower(F.coalesce("text", F.lit(""))), _PARAGRAPH_BREAK_PATTERN
    )
    findings = F.transform(
        _build_findings(_score_paragraphs(paragraphs, model), model), add_confirmed_flag
    )
    scanned = select_texts(documents).select("doc_id", findings.alias("findings"))
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    top_family = F.coalesce(F.array_max(confirmed).family, F.lit(UNKNOWN))
    return scanned.withColumns(
        {
            "license": top_family,
            "licenses": F.sort_array(F.array_distinct(confirmed.family)),
        }
    )


def _score_paragraphs(paragraphs: Column, model: LicenseModel) -> Column:
    """Return each paragraph's in-vocabulary n-grams (`grams`) and class `logits`."""
    buckets = [{} for _ in range(2 * len(model.weights) + 1)]
    for ngram, weights in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
    weight_table = _nested_literal(buckets, "array<map<string, array<double>>>")
    vocabulary = [ngram for ngram in model.weights if " " not in ngram]

    def get_weights(ngram: Column) -> Column:
        return weight_table[F.crc32(ngram) % len(buckets)][ngram]

    def tokenize_and_mask_unknown(paragraph: Column) -> Column:
        words = F.regexp_extract_all(paragraph, F.lit(_WORD_PATTERN), 0)
        return F.transform(words, lambda word: F.when(word.isin(vocabulary), word))

    def extract_known_ngrams(words: Column) -> Column:
        def to_bigram(word: Column, index: Column) -> Column:
            return F.when(
                word.isNotNull(), F.concat(word, F.lit(" "), F.get(words, index + 1))
            )

        return F.filter(
            F.array_union(words, F.transform(words, to_bigram)),
            lambda ngram: get_weights(ngram).isNotNull(),
        )

    def add_weights(logits: Column, ngram: Column) -> Column:
        return F.zip_with(
            logits, get_weights(ngram), lambda logit, weight: logit + weight
        )

    def compute_logits(ngrams: Column) -> Column:
        return F.struct(
            *alias_columns(
                grams=ngrams,
                logits=F.aggregate(
                    ngrams, _nested_literal(model.bias, "array<double>"), add_weights
                ),
            )
        )

    return reduce(
        F.transform,
        (tokenize_and_mask_unknown, extract_known_ngrams, compute_logits),
        paragraphs,
    )


def _build_findings(scored_paragraphs: Column, model: LicenseModel) -> Column:
    """Build a finding for each paragraph classified as a license family, matched against that family's templates."""
    templates = _nested_literal(model.templates, "map<string, array<array<string>>>")

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def compute_containment(template: Column) -> Column:
            return F.size(F.array_intersect(template, paragraph.grams)) / F.size(
                template
            )

        logits = paragraph.logits
        max_logit = F.array_max(paragraph.logits)
        family = F.lit(list(model.classes))[F.array_position(logits, max_logit) - 1]
        probability = 1 / F.aggregate(
            logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
        match = F.array_max(F.transform(templates[family], compute_containment))
        finding = F.struct(
            *alias_columns(
                probability=probability, paragraph=index, family=family, match=match
            )
        )
        return F.when(logits[0] < max_logit, finding)

    return F.array_compact(F.transform(scored_paragraphs, classify_paragraph))


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())


def _extract_ngrams(words: Sequence[str]) -> set[str]:
    return {*words, *map(" ".join, pairwise(words))}


def _augment_examples(
    notices: Mapping[str, Sequence[str]],
    negative_texts: Sequence[str],
    rng: random.Random,
) -> Iterator[tuple[list[str], str]]:
    """Yield (words, label) pairs: each perturbed notice, then two negatives (non-notice text, random notice words)."""
    negatives = [[], *map(_words, negative_texts)]
    labeled_notices = [
        (family, _words(text)) for family, texts in notices.items() for text in texts
    ]
    notice_words = [word for _, words in labeled_notices for word in words]
    for (family, words), _ in product(labeled_notices, range(_EXAMPLES_PER_NOTICE)):
        prefix, suffix = (
            rng.choice(negatives) if rng.random() < 0.4 else [] for _ in range(2)
        )
        dropped_indices = rng.sample(
            range(len(words)), rng.choice([0, 0, len(words) // 6])
        )
        yield [
            *prefix,
            *(word for index, word in enumerate(words) if index not in dropped_indices),
            *suffix,
        ], family
        yield [*prefix, *rng.choice(negatives), *suffix], UNKNOWN
        yield rng.choices(notice_words, k=rng.randrange(40)), UNKNOWN


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _fit(features: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros((features.shape[1], wanted.shape[1]), np.float32)
    bias = np.zeros(wanted.shape[1], np.float32)
    optimizer = Adam({"weights": weights, "bias": bias}, _LEARNING_RATE)
    for _ in range(_STEPS):
        errors = (np.exp(_log_softmax(features @ weights + bias)) - wanted) / len(
            wanted
        )
        optimizer.step(
            {
                "weights": features.T @ errors + _WEIGHT_DECAY * weights,
                "bias": errors.sum(axis=0),
            }
        )
    return weights.astype(float), bias.astype(float)


def _calibrate(
    weights: np.ndarray, bias: np.ndarray, features: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Scale all logits and shift the unknown-class logit to minimize log loss on held-out examples."""
    logits = features @ weights + bias
    is_unknown = np.arange(len(bias)) == 0
    param_grid = product(np.geomspace(0.5, 2, 9), np.linspace(-2, 2, 9))
    scale, shift = max(
        param_grid,
        key=lambda p: (wanted * _log_softmax(p[0] * logits + p[1] * is_unknown)).sum(),
    )
    return scale * weights, scale * bias + shift * is_unknown
