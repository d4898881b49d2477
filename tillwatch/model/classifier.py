"""Training, persistence and scoring for the gradient-boosted tree classifier, using Spark ML."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.columns import flag, alias_columns
from tillwatch.model.dataset import FEATURES, TEXT_FEATURES, TimeSplit, is_validation
from tillwatch.session import union_variants
from tillwatch.sources.folders import ManifestLog, checkpoint

FRAUD_THRESHOLD = 0.5

# Lower than any real value, so that a tree can split missing values into their own branch.
_MISSING_SENTINEL = -1e30
_MAX_FEATURE_VALUE = 1e30
# Each partition sends a histogram per tree node, so the partition count scales with the square root of the row count.
_SINGLE_PARTITION_ROWS = 2_000
# Validation rows are only scored by each new tree, so partitions must be large to amortize task overhead.
_VALIDATION_ROWS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for the classifier.

    Spark's trees have no L1 or L2 regularization. The closest equivalent is a minimum leaf weight,
    which also prevents overconfident leaves based on a few rows; it is about `leaf_scale` times
    the square root of the row count. Spark measures split gain per unit of weight, so
    `least_split_gain` is divided by the total weight of all rows.
    """

    most_trees: int = 150
    learning_rate: float = 0.1
    depth: int = 6
    row_share: float = 0.8
    feature_share: float = 0.8
    least_split_gain: float = 0.1
    leaf_scale: float = 4
    # Early stopping: training ends at the first tree that reduces validation loss by less than this fraction.
    least_progress: float = 0.001
    # More bins are used if a categorical feature has a higher cardinality.
    least_bins: int = 64
    seed: int = 42


@dataclass(frozen=True)
class FraudModel:
    """A fitted classifier with its preprocessing stages. `folder` is its storage location, or None if unsaved."""

    pipeline: PipelineModel
    folder: str | None = None

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        return ManifestLog(spark, path).latest() is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        manifest = ManifestLog(spark, path).latest()
        if manifest is None:
            raise FileNotFoundError(f"no model has been stored at {path}")
        folder = f"{path}/{manifest['folder']}"
        return cls(PipelineModel.load(folder), folder)

    def save(self, spark: SparkSession, path: str) -> FraudModel:
        """Save the model as the latest version. The previous version stays active until the write completes."""
        manifest_log = ManifestLog(spark, path)
        folder_name = manifest_log.new_folder()
        self.pipeline.save(f"{path}/{folder_name}")
        manifest_log.add({"folder": folder_name})
        return FraudModel(self.pipeline, f"{path}/{folder_name}")

    @property
    def trees(self) -> GBTClassificationModel:
        return self.pipeline.stages[-1]

    @property
    def features(self) -> list[str]:
        return [
            name.removeprefix("_encoded_")
            for name in self.pipeline.stages[-2].getInputCols()
        ]

    def score(self, rows: DataFrame, with_vector: bool = False) -> DataFrame:
        """Add the fraud probability (`ai_fraud_score`) and the predicted class (`predicted_is_fraud`)."""
        probability = vector_to_array("_probability")[1]
        output_cols = {
            "predicted_is_fraud": flag(probability > FRAUD_THRESHOLD),
            "ai_fraud_score": probability,
        }
        if with_vector:
            output_cols["feature_vector"] = vector_to_array("_features")
        return (
            self.pipeline.transform(rows)
            .withColumns(output_cols)
            .select(*rows.columns, *output_cols)
        )

    def with_leaves(self, rows: DataFrame) -> DataFrame:
        """Add `leaves`: the row's leaf index in each tree, numbered from left to right."""
        predictions_df = self.pipeline.transform(rows, {self.trees.leafCol: "_leaves"})
        return predictions_df.select(
            *rows.columns, vector_to_array("_leaves").cast("array<int>").alias("leaves")
        )


def train(
    split: TimeSplit,
    features: Sequence[str] = FEATURES,
    settings: BoostingParams = BoostingParams(),
) -> FraudModel:
    """Fit on the rows before the cutoff, with balanced class weights and early stopping on the validation set."""
    total_rows, _, validation_rows = split.counts
    if total_rows == validation_rows:
        raise ValueError("there are no labelled rows to fit before the cutoff")
    preprocessor = _fit_preprocessing(split.training.filter(~is_validation()), features)
    max_categories = max(map(len, preprocessor.stages[0].labelsArray)) + 1
    examples_df = _examples(split, preprocessor)
    classifier = GBTClassifier(
        featuresCol="_features",
        labelCol="is_fraud",
        weightCol="_weight",
        maxIter=settings.most_trees,
        stepSize=settings.learning_rate,
        maxDepth=settings.depth,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(settings.feature_share),
        minInfoGain=settings.least_split_gain / total_rows,
        minWeightFractionPerNode=1 / (2 + math.sqrt(total_rows) / settings.leaf_scale),
        validationTol=settings.least_progress,
        maxBins=max(settings.least_bins, max_categories),
        seed=settings.seed,
    ).setProbabilityCol("_probability")
    if validation_rows:
        classifier.setValidationIndicatorCol("_held_back")
    return FraudModel(
        PipelineModel([*preprocessor.stages, classifier.fit(examples_df)])
    )


def _examples(split: TimeSplit, preprocessor: PipelineModel) -> DataFrame:
    """Return the training and validation sets as weighted feature vectors, in separate partitions.

    `_held_back` is a literal within each set, so when the classifier filters for one, no tasks run for the other.
    """

    def prepare_subset(held_back: bool) -> DataFrame:
        preprocessed_df = preprocessor.transform(_build_weighted_rows(split, held_back))
        # Boosting reads its input in hundreds of jobs, and also checkpoints its predictions every few trees.
        checkpointed_df = checkpoint(
            preprocessed_df.select("_features", "is_fraud", "_weight")
        )
        return checkpointed_df.withColumn("_held_back", F.lit(held_back))

    return union_variants(
        split.rows.sparkSession,
        prepare_subset,
        (False, True) if split.counts.validation_rows else (False,),
    )


def _build_weighted_rows(split: TimeSplit, held_back: bool) -> DataFrame:
    """Return the deduplicated training or validation rows, weighted by class and by occurrence count.

    Boosting samples rows by their position within a partition. Partitioning and sort order depend only
    on the data, so results are deterministic across reruns, retries and cluster sizes.
    """
    example_cols = ["transaction_id", "is_fraud", *FEATURES]
    df = split.training.filter(is_validation() == held_back).select(
        *example_cols, *alias_columns(_weight=split.class_weight)
    )
    if held_back:
        num_partitions = math.ceil(
            split.counts.validation_rows / _VALIDATION_ROWS_PER_PARTITION
        )
    else:
        num_partitions = math.ceil(
            math.sqrt(split.counts.rows / _SINGLE_PARTITION_ROWS)
        )
        # Spark requires at least as many examples as categories, so add a zero-weight row for the unseen-value category.
        placeholder_df = df.sparkSession.sql("SELECT 0L AS is_fraud, 0D AS _weight")
        df = df.unionByName(placeholder_df, allowMissingColumns=True)
    repartitioned_df = df.repartition(num_partitions, "transaction_id")
    return (
        repartitioned_df.groupBy(*example_cols)
        .agg(F.sum("_weight").alias("_weight"))
        .sortWithinPartitions(example_cols)
    )


def _fit_preprocessing(rows: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit the preprocessing stages. Each distinct string is a category; unseen and null values share an extra one."""
    categorical_cols = [name for name in features if name in TEXT_FEATURES]
    indexer = StringIndexer(
        inputCols=categorical_cols,
        outputCols=[f"_encoded_{name}" for name in categorical_cols],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    ).fit(rows)

    numeric_exprs = [
        f"IF({name} IS NULL, {_MISSING_SENTINEL}, least(double({name}), {_MAX_FEATURE_VALUE})) AS _encoded_{name}"
        for name in features
        if name not in TEXT_FEATURES
    ]
    imputer = SQLTransformer(
        statement=f"SELECT *, {', '.join(numeric_exprs)} FROM __THIS__"
    )
    assembler = VectorAssembler(
        inputCols=[f"_encoded_{name}" for name in features], outputCol="_features"
    )
    return PipelineModel([indexer, imputer, assembler])
