"""Fraud ring detection from shared devices and IP addresses. Identifiers are compared without normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.forensics.signals import RING_SIZE_THRESHOLD
from tillwatch.functions.columns import flag, alias_columns
from tillwatch.medallion.rules import Watchlists
from tillwatch.operators.graph import SharedLinks
from tillwatch.operators.history import Past, Timeline, with_measures
from tillwatch.operators.skew import LookupTable, get_rows_per_task
from tillwatch.sources.folders import stage

ENTITY_COLUMNS = {"device": "device_id", "ip": "ip_address"}

# A theta sketch with 2^14 entries is exact up to that many customers, and within about 1% beyond.
_SKETCH_BITS = 14


def explode_entities(silver_df: DataFrame, *keep: str) -> DataFrame:
    """Explode each transaction into one row per non-null device or IP address. Supports batch and streaming."""
    entities = [
        F.struct(*alias_columns(entity_kind=F.lit(kind), entity=F.col(name)))
        for kind, name in ENTITY_COLUMNS.items()
    ]
    return silver_df.select(F.inline(F.array(*entities)), "customer_id", *keep).filter(
        F.isnotnull("entity")
    )


def estimate_entity_users(silver_df: DataFrame) -> DataFrame:
    """Count rows and approximate distinct customers per device and IP address, merging sketches in one shuffle."""
    sketch = F.theta_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS)
    metrics = alias_columns(
        txn_rows=F.count("*"), approx_customers=F.theta_sketch_estimate(sketch)
    )
    entities_df = (
        explode_entities(silver_df).groupBy("entity_kind", "entity").agg(*metrics)
    )
    return entities_df.withColumn(
        "is_ring", flag(F.col("approx_customers") >= RING_SIZE_THRESHOLD)
    )


def running_entity_user_counts(silver_df: DataFrame) -> DataFrame:
    """Count the distinct customers of each transaction's device and IP address as of its timestamp.

    Each customer's first use produces one event, so a running count of events is a running distinct count.
    Events have a null transaction ID, so they sort before transactions with the same timestamp.
    """
    txns_df = silver_df.withColumn("_micros", F.unix_micros("transaction_timestamp"))
    max_rows = 2 * txns_df.count()
    source_df = txns_df.select(
        "transaction_id",
        *ENTITY_COLUMNS.values(),
        "_micros",
        F.zeroifnull("_micros").alias("_at"),
    )
    result_df = source_df
    for kind, entity_col in ENTITY_COLUMNS.items():
        is_valid = F.isnotnull(entity_col) & F.isnotnull("_micros")
        count_col = f"{kind}_users_so_far"
        first_uses_df = (
            txns_df.filter(is_valid)
            .groupBy(entity_col, "customer_id")
            .agg(F.min("_micros").alias("_at"))
        )
        events_df = first_uses_df.select(
            entity_col, "_at", F.lit(True).alias("_first_use")
        )
        if max_rows > get_rows_per_task(silver_df.sparkSession):
            events_df = stage(events_df)
        combined_df, combined_source_df = (
            df.unionByName(events_df, allowMissingColumns=True)
            for df in (result_df, source_df)
        )
        timeline = Timeline([entity_col], ["_at", "transaction_id"])
        counted_df = with_measures(
            combined_df,
            timeline,
            {count_col: Past("count", "_first_use")},
            combined_source_df,
            max_rows,
        )
        result_df = (
            counted_df.filter(F.isnull("_first_use"))
            .drop("_first_use")
            .withColumn(count_col, F.when(is_valid, F.col(count_col)))
        )

    count_cols = [f"{kind}_users_so_far" for kind in ENTITY_COLUMNS]
    return result_df.select(
        "transaction_id",
        *count_cols,
        flag(F.greatest(*count_cols) >= RING_SIZE_THRESHOLD).alias("is_ring_so_far"),
    )


def ring_components(silver_df: DataFrame) -> DataFrame:
    """Return each customer's ring (their connected component in the shared-device graph) and its metrics."""
    device_graph = _build_device_graph(silver_df)
    edges_df = device_graph.with_components.withColumnRenamed("member", "customer_id")
    # Union transactions with shared-device edges to combine both in a single aggregation per customer.
    customers_df = stage(
        silver_df.select("customer_id", "is_fraud")
        .unionByName(edges_df, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                component=F.max("component"),
                defrauds=F.max(flag(F.col("is_fraud") == 1)),
            )
        )
    )
    vertices_df = customers_df.dropna().unionByName(
        edges_df.select("component", "link").distinct(), allowMissingColumns=True
    )
    ring_metrics = alias_columns(
        ring_id=F.min("customer_id"),
        ring_size=F.count("customer_id"),
        ring_devices=F.count("link"),
        ring_fraud_customers=F.sum("defrauds"),
    )
    singleton_defaults = {
        "ring_id": F.col("customer_id"),
        "ring_size": F.lit(1),
        "ring_devices": F.lit(0),
        "ring_fraud_customers": F.col("defrauds"),
    }
    rings_df = LookupTable(
        vertices_df.groupBy("component").agg(*ring_metrics),
        ["component"],
        device_graph.total_rows,
    ).join(customers_df)
    return rings_df.select(
        "customer_id",
        *(
            F.coalesce(name, default).alias(name)
            for name, default in singleton_defaults.items()
        ),
    )


def drop_address_exposure(silver_df: DataFrame, watchlists: Watchlists) -> DataFrame:
    """For customers connected by shared devices to a drop-address user, return the nearest one and the distance."""
    sources_df = (
        watchlists.mark(silver_df)
        .filter("_on_drop_address")
        .select(F.col("customer_id").alias("member"))
    )
    nearest_df = _build_device_graph(silver_df).nearest_sources(sources_df.distinct())
    return nearest_df.withColumnsRenamed(
        {"member": "customer_id", "source": "nearest_source"}
    )


def _build_device_graph(silver_df: DataFrame) -> SharedLinks:
    return SharedLinks(
        silver_df.select(
            *alias_columns(member=F.col("customer_id"), link=F.col("device_id"))
        ).dropna()
    )
