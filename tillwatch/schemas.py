"""Table schema definitions. Column order is part of each table's interface."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
TIME = TimestampType()


def fields(data_type: DataType, names: str) -> list[StructField]:
    """Build nullable fields of the given type from whitespace-separated names."""
    return [StructField(name, data_type) for name in names.split()]


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


RAW = StructType(
    fields(
        TEXT,
        """transaction_id transaction_timestamp account_creation_date ingested_at amount_raw
        current_balance_raw currency_code transaction_type transaction_status customer_id first_name
        last_name email_address phone_number billing_address billing_zip shipping_address shipping_zip
        card_bin card_last4 card_network card_type merchant_id merchant_name merchant_category_code
        merchant_country ip_address user_agent device_id channel entry_mode cvv_response_code
        avs_response auth_response_code three_d_secure_status is_fraud attack_type""",
    )
)

RAW_WITH_FORMAT = StructType(RAW.fields + fields(TEXT, "file_format"))

QUARANTINE = StructType(RAW.fields + fields(TEXT, "reject_reason"))

SILVER = StructType(
    fields(TEXT, "transaction_id full_name email_address phone_number")
    + fields(REAL, "amount_clean balance_clean")
    + fields(
        TEXT,
        """currency_code transaction_type transaction_status merchant_country billing_zip shipping_zip
        billing_address shipping_address card_bin card_last4 card_network card_type merchant_id
        merchant_name merchant_category_code ip_address user_agent device_id channel entry_mode
        cvv_response_code avs_response auth_response_code three_d_secure_status""",
    )
    + fields(TIME, "transaction_timestamp account_creation_date")
    + fields(TEXT, "customer_id attack_type")
    + fields(WHOLE, "is_fraud")
    + fields(TIME, "ingested_at")
)

GOLD = StructType(
    SILVER.fields
    + fields(WHOLE, "account_age_minutes hour_of_day day_of_week")
    + fields(REAL, "amount_to_balance_ratio log_amount")
    + fields(WHOLE, "zip_mismatch is_high_risk_country is_fresh_account")
    + fields(WHOLE, "velocity_1h velocity_24h time_since_last_txn")
    + fields(REAL, "avg_amount_deviation")
    + fields(WHOLE, "device_risk_score")
    + fields(
        WHOLE, "is_bot_agent is_bad_ip is_drop_house is_bin_attack is_midnight_ghost"
    )
    + fields(TEXT, "sql_baseline_flag")
)

CLASS_PROBABILITIES = ArrayType(
    StructType(fields(WHOLE, "label") + fields(REAL, "prob"))
)

SCORED = StructType(
    SILVER.fields
    + fields(WHOLE, "predicted_is_fraud")
    + fields(CLASS_PROBABILITIES, "predicted_is_fraud_probs")
)

SIGNALS = StructType(
    fields(WHOLE, "stat_low_sample_size stat_is_iqr_anomaly")
    + fields(REAL, "stat_zscore")
    + fields(WHOLE, "stat_is_zscore_anomaly")
    + fields(REAL, "stat_modified_zscore")
    + fields(WHOLE, "stat_is_mad_anomaly")
    + fields(REAL, "stat_amount_percentile")
    + fields(WHOLE, "stat_is_top_percentile stat_txns_last_1h stat_is_velocity_anomaly")
    + fields(REAL, "stat_poisson_pvalue")
    + fields(WHOLE, "stat_is_poisson_anomaly")
    + fields(REAL, "stat_hour_deviation")
    + fields(WHOLE, "stat_is_odd_hour stat_is_round_amount stat_is_structuring")
    + fields(REAL, "stat_mahalanobis_score")
    + fields(WHOLE, "stat_is_maha_anomaly")
    + fields(REAL, "stat_cosine_similarity stat_behavior_entropy")
    + fields(WHOLE, "stat_is_high_entropy stat_is_rare_behavior_path")
    + fields(REAL, "stat_benford_hi_ratio")
    + fields(WHOLE, "stat_is_benford_anomaly")
    + fields(REAL, "stat_iso_score")
    + fields(
        WHOLE,
        "stat_is_iso_anomaly stat_device_shared_users stat_ip_shared_users stat_is_fraud_ring",
    )
)

NON_LEARNED_SIGNALS = tuple(name for name in SIGNALS.names if "_iso_" not in name)

PUBLISHED = StructType(
    GOLD.fields
    + fields(REAL, "ai_fraud_score")
    + SIGNALS.fields
    + fields(WHOLE, "stat_signal_count")
    + fields(REAL, "composite_risk_score")
    + fields(TEXT, "risk_band risk_reason final_ciso_decision secure_ip_hash")
)

WATCHLISTS = StructType(fields(TEXT, "kind listed_value"))

LOAD_RUNS = StructType(
    fields(WHOLE, "run_id")
    + fields(TIME, "started_at")
    + fields(WHOLE, "batch_size")
    + fields(BooleanType(), "reset_data")
)
