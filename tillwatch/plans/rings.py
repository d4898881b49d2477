"""Queries on the devices and IP addresses that customers share in the silver history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.forensics import rings
from tillwatch.medallion.rules import Watchlists
from tillwatch.sources.inputs import InputTables


def shared_users_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per device and IP address as of each transaction, avoiding data leakage in training."""
    return rings.running_entity_user_counts(InputTables(spark, data_dir).history)


def fraud_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's ring (connected component) with counts of members, shared devices and fraud customers."""
    return rings.ring_components(InputTables(spark, data_dir).history)


def drop_address_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path, in shared-device hops, from a customer to anyone who shipped to a drop address."""
    inputs = InputTables(spark, data_dir)
    return rings.drop_address_exposure(inputs.history, Watchlists(inputs.watchlists))


def approx_shared_entity_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count per device and IP address using a sketch."""
    return rings.estimate_entity_users(InputTables(spark, data_dir).history)
