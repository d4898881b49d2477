"""Queries on raw records: individual cleaning steps, PII masking and data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import alias_columns
from tillwatch.functions.privacy import hash_ip, mask_email, mask_phone
from tillwatch.medallion import cleaning, quality
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.warehouse import Warehouse


def clean_contact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's capitalised full name, normalised email address and trimmed phone number."""
    cleaned_df = cleaning.with_contact_fields(InputTables(spark, data_dir).raw)
    return cleaned_df.select(
        "transaction_id", "full_name", "email_address", "phone_number"
    )


def parse_money_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's amount and balance as numbers. Unparseable values become null."""
    parsed_df = cleaning.with_money_fields(InputTables(spark, data_dir).raw)
    return parsed_df.select("transaction_id", "amount_clean", "balance_clean")


def parse_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the transaction, account creation and ingestion timestamps as UTC. Unparseable values become null."""
    parsed_df = cleaning.with_time_fields(InputTables(spark, data_dir).raw)
    return parsed_df.select("transaction_id", *cleaning.TIME_FIELDS)


def normalise_code_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each record's country, currency, channel, response codes and label to canonical values."""
    normalised_df = cleaning.with_code_fields(InputTables(spark, data_dir).raw)
    return normalised_df.select("transaction_id", *cleaning.CODE_FIELDS)


def mask_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask email addresses and phone numbers and hash IP addresses so that records can be shared."""
    masked_cols = alias_columns(
        email_masked=mask_email("email_address"),
        phone_masked=mask_phone("phone_number"),
        secure_ip_hash=hash_ip("ip_address"),
    )
    return InputTables(spark, data_dir).raw.select("transaction_id", *masked_cols)


def raw_reject_quarantine(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write records without a valid amount or timestamp to the quarantine table and return their reject reasons."""
    quarantine_df = Warehouse.at(spark, warehouse).quarantine.replace(
        cleaning.get_rejected_records(InputTables(spark, data_dir).raw)
    )
    return quarantine_df.select(
        "transaction_id",
        "ingested_at",
        "amount_raw",
        "transaction_timestamp",
        "reject_reason",
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, placeholder, padded and distinct value counts, and maximum length."""
    return quality.profile_columns(InputTables(spark, data_dir).raw)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, valid, rejected, late-arriving and future-dated records in each load."""
    return quality.reconcile_loads(InputTables(spark, data_dir).raw)
