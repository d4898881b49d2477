"""Feature drift between the classifier's training data and the scoring window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns, sum_where
from tillwatch.model.dataset import FEATURES, TEXT_FEATURES, TimeSplit
from tillwatch.operators.history import Past, Timeline, with_measures
from tillwatch.sources.folders import stage

_BINS = 10
_DECIMALS = 6
_MIN_BIN_FRACTION = 0.0001


def measure_input_drift(split: TimeSplit) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the training and recent rows.

    Categorical features get one bin per value, numeric features are binned by exact training deciles, and nulls get
    a separate bin. A PSI above 0.25 is a common signal to retrain. The PSI is null if either set is empty.
    """
    counts_df = stage(_value_counts(split))
    total_aggs = alias_columns(
        all_training=F.sum("training"),
        all_recent=F.sum("recent"),
        numbers=sum_where("training", F.isnotnull("number")),
    )
    totals_df = F.broadcast(counts_df.groupBy("feature").agg(*total_aggs))

    # A value is above the k-th decile if and only if at least k tenths of the training values are smaller.
    rank_measures = {"smaller": Past("sum", "training")}
    numeric_df = with_measures(
        counts_df.filter(F.isnotnull("number")),
        Timeline(["feature"], ["number"]),
        rank_measures,
    )
    values_df = numeric_df.unionByName(
        counts_df.filter(F.isnull("number")), allowMissingColumns=True
    ).join(totals_df, "feature")
    decile = F.call_function(
        "div", _BINS * F.zeroifnull("smaller"), F.greatest("numbers", F.lit(1))
    )
    bin_label = F.when(
        F.isnotnull("number"), F.least(decile, F.lit(_BINS - 1)).cast("string")
    ).otherwise(F.col("text"))
    bins = values_df.groupBy(
        "feature", "all_training", "all_recent", bin_label.alias("bin")
    )
    bins = bins.agg(*alias_columns(training=F.sum("training"), recent=F.sum("recent")))

    def bin_fraction(subset: str) -> Column:
        return F.when(
            F.col(f"all_{subset}") > 0,
            F.greatest(
                F.col(subset) / F.col(f"all_{subset}"), F.lit(_MIN_BIN_FRACTION)
            ),
        )

    drift_aggs = alias_columns(
        bins=F.count("training"),
        training_nulls=sum_where("training", F.isnull("bin")),
        window_nulls=sum_where("recent", F.isnull("bin")),
        unseen_rows=sum_where("recent", F.col("training") == 0),
        stability_index=F.sum(
            (bin_fraction("recent") - bin_fraction("training"))
            * F.ln(bin_fraction("recent") / bin_fraction("training"))
        ),
    )
    all_features_df = counts_df.sparkSession.range(1).select(
        F.explode(F.lit(list(FEATURES))).alias("feature")
    )
    return (
        bins.unionByName(all_features_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(*drift_aggs)
    )


def _value_counts(split: TimeSplit) -> DataFrame:
    """Count occurrences of each feature value (`text` or `number`) in the `training` and `recent` rows."""

    def to_feature_struct(name: str) -> Column:
        text, number = (
            (F.col(name), F.lit(None))
            if name in TEXT_FEATURES
            else (F.lit(None), F.round(name, _DECIMALS))
        )
        return F.struct(
            *alias_columns(
                feature=F.lit(name),
                text=text.cast("string"),
                number=number.cast("double"),
            )
        )

    filtered_df = split.rows.filter(split.is_training | split.is_recent)
    unpivoted_df = filtered_df.select(
        split.is_recent.alias("is_recent"),
        F.inline(F.array(*map(to_feature_struct, FEATURES))),
    )
    count_aggs = alias_columns(
        training=F.count_if(~F.col("is_recent")), recent=F.count_if("is_recent")
    )
    return unpivoted_df.groupBy("feature", "text", "number").agg(*count_aggs)
