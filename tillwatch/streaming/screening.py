"""Streaming jobs that clean incoming records, apply the static screening rules and maintain running aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.forensics.window import with_statistic_inputs
from tillwatch.functions import clock
from tillwatch.functions.columns import alias_columns, sum_where
from tillwatch.medallion.cleaning import clean_usable
from tillwatch.medallion.rules import RULE_COLUMNS, Watchlists, with_rule_verdict
from tillwatch.schemas import REAL, TEXT, TIME, WHOLE, fields
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.job import StreamJob

VERDICTS = schemas.select_fields(
    schemas.GOLD,
    "transaction_id",
    "transaction_timestamp",
    "amount_clean",
    *RULE_COLUMNS,
)
HOURLY_TOTALS = StructType(
    fields(TIME, "hour_start")
    + fields(TEXT, "sql_baseline_flag")
    + fields(WHOLE, "txn_rows fraud_rows")
    + fields(REAL, "amount_total")
)
BASELINES = StructType(
    fields(TEXT, "customer_id")
    + fields(WHOLE, "txn_rows")
    + fields(REAL, "amount_mean amount_std balance_mean hour_mean hour_std")
    + fields(TIME, "first_seen last_seen")
)


def build_raw_to_silver_job(raw_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that appends valid records to silver. New records are detected by arrival, not by load timestamp."""
    return StreamJob(clean_usable(raw_df), warehouse.silver)


def build_rule_verdicts_job(
    raw_df: DataFrame, watchlists: Watchlists, warehouse: Warehouse
) -> StreamJob:
    """Build a job that writes one rule verdict per transaction, dropping duplicates however late they arrive."""
    verdicts_df = with_rule_verdict(clean_usable(raw_df), watchlists).withColumn(
        "_batch", F.current_timestamp()
    )
    # Unlike `dropDuplicates`, this partially aggregates before the shuffle, so heavy duplication cannot skew a task.
    aggregated_df = verdicts_df.groupBy(VERDICTS.names).agg(
        *alias_columns(_first=F.min("_batch"), _last=F.max("_batch"))
    )
    deduplicated_df = aggregated_df.filter(F.col("_first") == F.col("_last"))
    return StreamJob(deduplicated_df, warehouse.table("rule_verdicts", VERDICTS))


def build_hourly_verdict_totals_job(
    silver_df: DataFrame, watchlists: Watchlists, warehouse: Warehouse
) -> StreamJob:
    """Build a job that upserts the transaction count, fraud count and total amount per UTC hour and rule verdict.

    A late row updates the totals for its event-time hour.
    """
    aggregations = alias_columns(
        txn_rows=F.count("*"),
        fraud_rows=F.count_if(F.col("is_fraud") == 1),
        amount_total=sum_where("amount_clean"),
    )
    verdicts_df = with_rule_verdict(
        silver_df.dropna(subset="transaction_timestamp"), watchlists
    )
    hour_start = clock.start_of_hour("transaction_timestamp").alias("hour_start")
    totals_df = verdicts_df.groupBy(hour_start, "sql_baseline_flag").agg(*aggregations)
    return StreamJob(
        totals_df,
        warehouse.keyed_table(
            "hourly_totals", HOURLY_TOTALS, "hour_start", "sql_baseline_flag"
        ),
    )


def build_customer_baselines_job(
    silver_df: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that upserts each customer's baseline amount, balance and transaction hour.

    Streaming state is limited to a few aggregate values per customer.
    """

    def stddev_or_zero(column: str) -> Column:
        return F.when(F.min(column) < F.max(column), F.stddev_samp(column)).otherwise(
            0.0
        )

    aggregations = alias_columns(
        txn_rows=F.count("*"),
        amount_mean=F.avg("amount"),
        amount_std=stddev_or_zero("amount"),
        balance_mean=F.avg("balance"),
        hour_mean=F.avg("hour"),
        hour_std=stddev_or_zero("hour"),
        first_seen=F.min("transaction_timestamp"),
        last_seen=F.max("transaction_timestamp"),
    )
    baselines_df = (
        with_statistic_inputs(silver_df)
        .groupBy(F.col("group_key").alias("customer_id"))
        .agg(*aggregations)
    )
    return StreamJob(
        baselines_df,
        warehouse.keyed_table("customer_baselines", BASELINES, "customer_id"),
    )
