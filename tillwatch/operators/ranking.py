"""Exact binary classification metrics for predicted probabilities and 0/1 labels, across all thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns, sum_where
from tillwatch.operators.history import Past, Timeline, with_measures
from tillwatch.sources.folders import stage

MIN_PROBABILITY = 1e-15


def compute_binary_metrics(
    df: DataFrame,
    score_column: str,
    label_column: str,
    threshold: float = 0.5,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute class counts, the confusion matrix at `threshold`, ROC AUC, average precision and log loss per group.

    Scores above `threshold` are predicted positive, and unlabelled rows are excluded. Counts per score
    are accumulated in descending score order, which avoids pairwise comparisons and binning.
    """
    score_counts_df = stage(
        df.filter(F.col(label_column).isin(0, 1))
        .groupBy(
            *group_keys,
            *alias_columns(all_scores=F.lit(True), falling=-F.col(score_column)),
        )
        .agg(
            *alias_columns(
                ones=F.count_if(F.col(label_column) == 1),
                zeros=F.count_if(F.col(label_column) == 0),
            )
        )
    )
    measures = {"ones_above": Past("sum", "ones"), "zeros_above": Past("sum", "zeros")}
    ranked_df = with_measures(
        score_counts_df, Timeline([*group_keys, "all_scores"], ["falling"]), measures
    ).fillna(0, list(measures))

    positives = F.col("ones")
    negatives = F.col("zeros")
    probability = -F.col("falling")
    cum_positives = F.col("ones_above") + positives
    cum_negatives = F.col("zeros_above") + negatives
    predicted_positive = probability > threshold
    true_positives = sum_where(positives, predicted_positive)
    metrics = alias_columns(
        labelled_rows=sum_where(positives + negatives),
        positives=sum_where(positives),
        true_positives=true_positives,
        false_positives=sum_where(negatives, predicted_positive),
        false_negatives=sum_where(positives, ~predicted_positive),
        true_negatives=sum_where(negatives, ~predicted_positive),
        precision=F.try_divide(
            true_positives, sum_where(positives + negatives, predicted_positive)
        ),
        recall=F.try_divide(true_positives, F.sum(positives)),
        roc_auc=F.try_divide(
            F.sum(negatives * (cum_positives - positives / 2)),
            F.sum(positives).cast("double") * F.sum(negatives),
        ),
        average_precision=F.try_divide(
            F.sum(positives * (cum_positives / (cum_positives + cum_negatives))),
            F.sum(positives),
        ),
        log_loss=F.sum(
            positives * negative_log_likelihood(probability)
            + negatives * negative_log_likelihood(1 - probability)
        )
        / F.sum(positives + negatives),
    )
    return ranked_df.groupBy(*group_keys).agg(*metrics)


def negative_log_likelihood(probability: Column) -> Column:
    """Return the log loss given the predicted probability of the observed outcome."""
    return -F.log(F.greatest(probability, F.lit(MIN_PROBABILITY)))
