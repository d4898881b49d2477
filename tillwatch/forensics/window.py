"""Prepare scored transactions as input for the statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import clock
from tillwatch.functions.numeric import first_digit
from tillwatch.functions.text import trim

# Columns of a scored transaction that the statistics require.
FORENSIC_INPUTS = (
    "transaction_id",
    "customer_id",
    "transaction_timestamp",
    "account_creation_date",
    "amount_clean",
    "balance_clean",
    "merchant_name",
    "merchant_category_code",
    "device_id",
    "ip_address",
    "ai_fraud_score",
)
MIN_HIGH_DIGIT = 7


def with_fraud_score(predictions_df: DataFrame) -> DataFrame:
    """Add `ai_fraud_score` from an external classifier's class probabilities, defaulting to 0 if missing."""
    class_probs = F.col("predicted_is_fraud_probs")
    fraud_class = F.get(
        class_probs, F.array_position(class_probs["label"], 1).cast("int") - 1
    )
    return predictions_df.withColumn(
        "ai_fraud_score", F.zeroifnull(fraud_class["prob"])
    )


def with_statistic_inputs(scored_df: DataFrame) -> DataFrame:
    """Add the derived columns used by the statistics. Null amounts, balances and account ages become 0."""
    digit = first_digit("amount_clean")
    return scored_df.withColumns(
        {
            "group_key": trim("customer_id"),
            "micros": F.unix_micros("transaction_timestamp"),
            "hour": clock.hour_of_day("transaction_timestamp"),
            "amount": F.zeroifnull("amount_clean"),
            "balance": F.zeroifnull("balance_clean"),
            "account_age": F.zeroifnull(
                clock.minutes_between("account_creation_date", "transaction_timestamp")
            ),
            "first_digit": digit,
            "has_high_digit": (digit >= MIN_HIGH_DIGIT).cast("int"),
        }
    )
