"""Streaming alerts that can be created or updated by arbitrarily late data.

State is kept in a narrow table rather than per-key streaming state, which would send a hot key's entire
history to one task. Each micro-batch is appended to that table, and only the affected partitions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.forensics import statistics as stats
from tillwatch.forensics.rings import explode_entities
from tillwatch.forensics.signals import RING_SIZE_THRESHOLD
from tillwatch.forensics.window import with_statistic_inputs
from tillwatch.functions import clock
from tillwatch.operators.skew import LookupTable
from tillwatch.schemas import TEXT, TIME, WHOLE, fields
from tillwatch.sources.folders import stage
from tillwatch.sources.tables import Table
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.job import StreamJob

TRANSACTION_TIMES = StructType(
    fields(TEXT, "transaction_id group_key")
    + fields(WHOLE, "micros")
    + fields(TIME, "transaction_timestamp ingested_at")
)
VELOCITY_ALERTS = StructType(
    fields(TEXT, "transaction_id customer_id")
    + fields(TIME, "transaction_timestamp")
    + fields(WHOLE, "txns_last_1h")
)
ENTITY_USERS = StructType(
    fields(TEXT, "entity_kind entity customer_id") + fields(TIME, "first_loaded")
)
RING_ALERTS = StructType(
    fields(TEXT, "entity_kind entity")
    + fields(WHOLE, "customers")
    + fields(TIME, "reached_at")
)


def build_velocity_alerts_job(
    silver_stream: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that alerts on each transaction that is at least its customer's fifth within an hour."""
    state_table = warehouse.dated_table("transaction_times", TRANSACTION_TIMES)

    def compute_alert_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_df = state_table.append_batch(batch_df.distinct(), batch_id)
        event_time = F.timestamp_micros("micros")
        context_df = (
            stage(_get_velocity_context(new_df, state_table))
            if batch_id
            else new_df.withColumn("_affected", F.lit(True))
        )
        velocity_df = stats.compute_customer_statistics(
            context_df, [stats.hourly_velocity], ["group_key", "micros", "_affected"]
        )
        alerts_df = velocity_df.filter(
            "_affected AND stat_is_velocity_anomaly = 1"
        ).withColumn("transaction_timestamp", event_time)
        return alerts_df.withColumnsRenamed(
            {"group_key": "customer_id", "stat_txns_last_1h": "txns_last_1h"}
        )

    txn_stream = with_statistic_inputs(
        silver_stream.dropna(subset="transaction_timestamp")
    ).select(TRANSACTION_TIMES.names)
    return StreamJob(
        txn_stream,
        warehouse.keyed_table("velocity_alerts", VELOCITY_ALERTS, "transaction_id"),
        compute_alert_updates,
    )


def _get_velocity_context(new_df: DataFrame, state_table: Table) -> DataFrame:
    """Return the distinct transactions whose counts may change (flagged `_affected`), plus their lookback rows.

    A new row can change counts in its own clock hour and the next. Recomputing them also requires the previous hour.
    """
    hour_offsets = [-1, 0, 1]
    event_hour = clock.epoch_hour(F.timestamp_micros("micros"))
    hours_df = (
        new_df.withColumn("_step", F.explode(F.lit(hour_offsets)))
        .groupBy("group_key", (event_hour + F.col("_step")).alias("_hour"))
        .agg((F.max("_step") >= 0).alias("_affected"))
    )
    hours_lookup = LookupTable(hours_df, ["group_key", "_hour"])
    hour_start = F.timestamp_seconds(F.col("_hour") * clock.SECONDS_PER_HOUR)
    partitions = state_table.parts_of(
        hours_lookup.table.select(hour_start.alias("transaction_timestamp"))
    )
    return hours_lookup.join(
        state_table.read(partitions).withColumn("_hour", event_hour), "inner"
    ).distinct()


def build_ring_alerts_job(silver_stream: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that alerts on devices and IPs with eight or more customers, recording when the eighth was loaded."""
    state_table = warehouse.bucketed_table("entity_users", ENTITY_USERS, "entity")
    entity_keys = ["entity", "entity_kind"]
    usage_keys = [*entity_keys, "customer_id"]

    def compute_alert_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        usage_df = batch_df.groupBy(usage_keys).agg(
            F.min("ingested_at").alias("first_loaded")
        )
        new_df = state_table.append_batch(
            (
                _filter_new_or_earlier_uses(usage_df, state_table, usage_keys)
                if batch_id
                else usage_df
            ),
            batch_id,
        )
        affected_df = LookupTable(
            new_df.select(entity_keys).distinct(), entity_keys
        ).search(state_table.read(state_table.parts_of(new_df)))
        customers_df = affected_df.groupBy(usage_keys).agg(
            F.min("first_loaded").alias("reached_at")
        )
        # Spark's window group limit keeps only each task's first N customers per entity before the shuffle.
        customer_rank = F.row_number().over(
            Window.partitionBy(entity_keys).orderBy("reached_at")
        )
        threshold_df = customers_df.withColumn("_place", customer_rank).filter(
            F.col("_place") == RING_SIZE_THRESHOLD
        )
        return (
            customers_df.groupBy(entity_keys)
            .agg(F.count("reached_at").alias("customers"))
            .join(threshold_df, entity_keys)
        )

    alerts_table = warehouse.keyed_table("ring_alerts", RING_ALERTS, *entity_keys)
    return StreamJob(
        explode_entities(silver_stream, "ingested_at"),
        alerts_table,
        compute_alert_updates,
    )


def _filter_new_or_earlier_uses(
    usage_df: DataFrame, state_table: Table, join_keys: list[str]
) -> DataFrame:
    """Return the entity-customer pairs that are new or have an earlier `first_loaded` than the stored state."""
    usage_lookup = LookupTable(usage_df, join_keys)
    existing_df = state_table.read(
        state_table.parts_of(usage_lookup.table)
    ).withColumnRenamed("first_loaded", "_known_since")
    matched_df = usage_lookup.join(existing_df, "inner")
    return usage_lookup.table.join(
        matched_df.filter(F.col("_known_since") <= F.col("first_loaded")),
        join_keys,
        "left_anti",
    )
