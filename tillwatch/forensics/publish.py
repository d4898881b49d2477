"""End-to-end fraud detection on a window of the gold table: model scoring, statistical signals and decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.forensics.decision import with_decision, with_reason
from tillwatch.forensics.reports import management_summary, volume_only_summary
from tillwatch.forensics.signals import ScoredWindow
from tillwatch.forensics.window import FORENSIC_INPUTS
from tillwatch.functions import clock
from tillwatch.functions.columns import bigint_literal, alias_columns
from tillwatch.functions.privacy import hash_ip
from tillwatch.medallion.loader import refresh
from tillwatch.medallion.rules import Watchlists
from tillwatch.model.classifier import BoostingParams, FraudModel, train
from tillwatch.model.dataset import WINDOW, TimeSplit
from tillwatch.session import union_variants
from tillwatch.sources.folders import stage, staging_scope
from tillwatch.sources.warehouse import Warehouse


def compute_full_decisions(scored_df: DataFrame, *keep: str) -> DataFrame:
    """Compute all fifteen statistics and the resulting risk score, risk band, reason and decision."""
    return with_reason(
        with_decision(ScoredWindow(scored_df).all_signals(keep, isolation_forest=True))
    )


def run_detection(
    raw_df: DataFrame, watchlists: Watchlists, warehouse: Warehouse
) -> DataFrame:
    """Run the scheduled job: append new raw records to silver and gold, then publish. The job is idempotent."""
    refresh(raw_df, watchlists, warehouse)
    return publish(warehouse)


def publish(warehouse: Warehouse) -> DataFrame:
    """Score the latest gold window with the saved model, overwrite the published table and return it."""
    model = FraudModel.load(warehouse.spark, warehouse.model_path)
    with staging_scope(warehouse.spark):
        return warehouse.published.replace(
            _score_and_decide(read_latest_window(warehouse), model)
        )


def read_latest_window(warehouse: Warehouse) -> DataFrame:
    """Read the last 15 days of the gold table, scanning only the matching date partitions."""
    return TimeSplit.before_last_window(warehouse.gold.read_last(WINDOW)).recent


def _score_and_decide(recent_df: DataFrame, model: FraudModel) -> DataFrame:
    """Score the wide rows once and stage them with a unique row ID. The statistics run on a narrow
    projection, and the results are joined back on the row ID, which avoids join key skew.
    """
    scored_df = stage(
        model.score(recent_df).withColumn("_row", F.monotonically_increasing_id())
    )
    decisions_df = compute_full_decisions(scored_df, "_row")
    result_cols = [
        name
        for name in schemas.PUBLISHED.names
        if name in decisions_df.columns and name not in scored_df.columns
    ]
    filled_df = scored_df.fillna(
        0, ["amount_clean", "balance_clean", "account_age_minutes"]
    )
    joined_df = filled_df.join(decisions_df.select("_row", *result_cols), "_row")
    return joined_df.withColumn("secure_ip_hash", hash_ip("ip_address"))


def backtest_windows(
    latest_split: TimeSplit,
    num_windows: int = 3,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Return a management summary for each recent gold window, using a model trained on data preceding it.

    Windows without usable training data report volumes only, with null for all decision-based metrics.
    """

    def backtest_window(window_no: int) -> DataFrame:
        split = latest_split.earlier(window_no - 1)
        if split.counts.can_teach:
            scored_df = stage(
                train(split, settings=params)
                .score(split.recent)
                .select(*FORENSIC_INPUTS, "is_fraud")
            )
            summary_df = management_summary(
                compute_full_decisions(scored_df, "is_fraud", "amount_clean")
            )
        else:
            summary_df = volume_only_summary(split.recent)
        return summary_df.select(
            *alias_columns(
                window_no=bigint_literal(window_no),
                window_start=clock.timestamp_literal(split.cutoff),
            ),
            "*",
        )

    return union_variants(
        latest_split.rows.sparkSession, backtest_window, range(1, num_windows + 1)
    )
