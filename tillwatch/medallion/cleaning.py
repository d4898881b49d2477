"""Clean raw text records into typed silver rows. Every step supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.columns import filter_without_pushdown
from tillwatch.functions.parsing import (
    ALL_TIMESTAMP_FORMATS,
    parse_integer,
    parse_money,
    parse_time,
)
from tillwatch.functions.text import is_placeholder, null_if_any, title_case, trim

# Maps each canonical country code to its aliases.
COUNTRY_ALIASES = {
    "USA": ("US", "UNITED STATES", "U.S.A"),
    "UK": ("GB", "UNITED KINGDOM"),
    "IND": ("IN", "INDIA"),
    "CAN": ("CA", "CANADA"),
    "RU": ("RUS", "RUSSIA"),
    "CH": ("CHE", "SWITZERLAND"),
}
UPPER_CASE_CODES = (
    "currency_code",
    "merchant_country",
    "card_network",
    "cvv_response_code",
    "avs_response",
)
LOWER_CASE_CODES = (
    "transaction_type",
    "transaction_status",
    "channel",
    "entry_mode",
    "three_d_secure_status",
)
NUMERIC_CODES = ("auth_response_code", "is_fraud")
CODE_FIELDS = sorted(
    UPPER_CASE_CODES + LOWER_CASE_CODES + NUMERIC_CODES, key=schemas.SILVER.names.index
)
TIME_FIELDS = ("transaction_timestamp", "account_creation_date", "ingested_at")


def with_contact_fields(raw_df: DataFrame) -> DataFrame:
    """Add a title-cased `full_name`, and normalize the email address and phone number."""
    normalized_columns = {
        "full_name": title_case(
            trim(F.concat_ws(" ", trim("first_name"), trim("last_name")))
        ),
        "email_address": F.lower(trim("email_address")),
        "phone_number": trim("phone_number"),
    }
    without_placeholders = {
        "email_address": null_if_any("email_address", "n/a", "null", "none"),
        "phone_number": null_if_any("phone_number", "n/a", "null"),
    }
    return raw_df.withColumns(normalized_columns).withColumns(without_placeholders)


def with_money_fields(raw_df: DataFrame) -> DataFrame:
    """Parse the amount and balance into numeric columns."""
    return raw_df.withColumns(
        {
            "amount_clean": parse_money("amount_raw"),
            "balance_clean": parse_money("current_balance_raw"),
        }
    )


def with_time_fields(raw_df: DataFrame) -> DataFrame:
    """Parse the three time fields as UTC timestamps. Only `transaction_timestamp` has multiple input formats."""
    parsed_columns = {
        "transaction_timestamp": parse_time(
            "transaction_timestamp", ALL_TIMESTAMP_FORMATS
        ),
        "account_creation_date": parse_time("account_creation_date"),
        "ingested_at": parse_time("ingested_at"),
    }
    return raw_df.withColumns({name: trim(name) for name in TIME_FIELDS}).withColumns(
        parsed_columns
    )


def with_code_fields(raw_df: DataFrame) -> DataFrame:
    """Normalize each code to its canonical form, and parse the fraud label as an integer."""
    normalized_df = raw_df.withColumns(
        {
            **{name: F.upper(trim(name)) for name in UPPER_CASE_CODES},
            **{name: F.lower(trim(name)) for name in LOWER_CASE_CODES},
            **{name: trim(name) for name in NUMERIC_CODES},
        }
    )
    alias_to_code = {
        alias: code for code, aliases in COUNTRY_ALIASES.items() for alias in aliases
    }
    return normalized_df.replace(alias_to_code, subset="merchant_country").withColumn(
        "is_fraud", parse_integer("is_fraud")
    )


def clean(raw_df: DataFrame) -> DataFrame:
    """Return one silver row per raw record. Unparseable values become null."""
    return with_contact_fields(
        with_code_fields(with_money_fields(with_time_fields(raw_df)))
    ).select(schemas.SILVER.names)


def nullify_placeholders(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace placeholders such as `N/A` and `None` with null. Optional and stricter than `clean`, which keeps most."""
    return df.withColumns(
        {name: F.when(~is_placeholder(name), F.col(name)) for name in columns}
    )


def is_usable() -> Column:
    """Return a predicate that matches cleaned rows with a non-null amount and transaction timestamp."""
    return F.isnotnull("amount_clean") & F.isnotnull("transaction_timestamp")


def clean_usable(raw_df: DataFrame) -> DataFrame:
    """Return silver rows for the records whose amount and transaction timestamp can both be parsed."""
    return filter_without_pushdown(clean(raw_df), is_usable())


def get_rejected_records(raw_df: DataFrame) -> DataFrame:
    """Return the records that `clean_usable` filters out, unchanged, each with a `reject_reason`."""
    parsed_columns = {
        "amount": parse_money("amount_raw"),
        "time": parse_time("_time_text", ALL_TIMESTAMP_FORMATS),
    }
    reason = F.concat_ws(
        "_and_",
        *(F.when(value.isNull(), field) for field, value in parsed_columns.items()),
    )
    flagged_df = raw_df.withColumn(
        "_time_text", trim("transaction_timestamp")
    ).withColumn("reject_reason", reason)
    return filter_without_pushdown(
        flagged_df.drop("_time_text"), F.col("reject_reason") != ""
    )
