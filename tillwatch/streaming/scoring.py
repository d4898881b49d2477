"""Streaming jobs that compute features and model scores for incoming transactions.

Each output table also stores the input columns that later batches need as history, so a single atomic
append writes both a batch's results and its contribution to the history. The tables are append-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.forensics.decision import is_blocked_by_model
from tillwatch.functions.columns import flag
from tillwatch.medallion.arrivals import with_features_on_arrival
from tillwatch.medallion.cleaning import clean_usable
from tillwatch.medallion.features import HISTORY_INPUTS, with_row_features
from tillwatch.medallion.memory import COMPACTION_AGE, LoadHistory
from tillwatch.medallion.repair import FEATURE_SCHEMA
from tillwatch.model.classifier import FraudModel
from tillwatch.model.dataset import BASELINE_FEATURES
from tillwatch.sources.folders import stage
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.job import StreamJob

MODEL_SCORES = StructType(
    schemas.select_fields(
        schemas.PUBLISHED, *HISTORY_INPUTS, "is_fraud", "ai_fraud_score"
    ).fields
    + schemas.fields(schemas.WHOLE, "is_blocked")
)


def build_history_features_job(
    silver_df: DataFrame, warehouse: Warehouse, compaction_age: int = COMPACTION_AGE
) -> StreamJob:
    """Build a job that computes each row's history features from its own load and all earlier loads.

    Loads must arrive in order and must not be split across micro-batches.
    """
    sink = warehouse.dated_table("arrival_features", FEATURE_SCHEMA, "ingested_at")

    def compute_features(batch_df: DataFrame, batch_id: int) -> DataFrame:
        history = (
            LoadHistory(sink, sink.cursor(), settled_after=compaction_age)
            if sink.exists()
            else None
        )
        return with_features_on_arrival(stage(batch_df), history)

    return StreamJob(silver_df.select(*HISTORY_INPUTS), sink, compute_features)


def build_model_scores_job(
    raw_df: DataFrame, history_df: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that scores transactions with the model saved in the warehouse.

    Loads must follow the silver data in `history_df`, in order, and must not be split across micro-batches.
    """
    model = FraudModel.load(warehouse.spark, warehouse.model_path)
    sink = warehouse.dated_table("arrival_scores", MODEL_SCORES, "ingested_at")

    def score_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        features_df = with_features_on_arrival(
            stage(batch_df), LoadHistory(sink, sink.cursor(), history_df)
        )
        return model.score(features_df).withColumn(
            "is_blocked", flag(is_blocked_by_model())
        )

    required_columns = dict.fromkeys([*HISTORY_INPUTS, "is_fraud", *BASELINE_FEATURES])
    return StreamJob(
        with_row_features(clean_usable(raw_df)).select(*required_columns),
        sink,
        score_batch,
    )
