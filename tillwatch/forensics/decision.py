"""Combine the model's fraud probability and the forensic signals into a risk score, a reason and a decision."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Signal(NamedTuple):
    column: str
    points: int
    counted: bool
    reason: str


# Each signal's weight in the risk score, whether it is included in the signal count, and its
# analyst-facing description. Reasons are listed in this order.
SIGNALS = (
    Signal("stat_is_iso_anomaly", 7, True, "Unsupervised anomaly (Isolation Forest)"),
    Signal("stat_is_velocity_anomaly", 7, True, "High velocity (5+ txns/hour)"),
    Signal("stat_is_fraud_ring", 7, True, "Shared device/IP (ring)"),
    Signal("stat_is_poisson_anomaly", 5, True, "Improbable burst (Poisson)"),
    Signal("stat_is_maha_anomaly", 4, True, "Multivariate outlier (Mahalanobis)"),
    Signal("stat_is_zscore_anomaly", 3, True, "Amount far from norm (Z-score)"),
    Signal("stat_is_mad_anomaly", 0, True, "Robust outlier (MAD)"),
    Signal("stat_is_structuring", 3, True, "Structuring amount"),
    Signal("stat_is_odd_hour", 2, True, "Unusual hour"),
    Signal("stat_is_benford_anomaly", 0, False, "Benford violation"),
    Signal("stat_is_iqr_anomaly", 0, True, "Spend outlier (IQR)"),
    Signal("stat_is_high_entropy", 0, False, "High behavior randomness"),
    Signal("stat_is_rare_behavior_path", 0, False, "Rare merchant transition"),
)
MODEL_POINTS = 55
DEFAULT_REASON = "No strong signals"

# Upper bounds are inclusive.
RISK_BAND_UPPER_BOUNDS = {"LOW": 30, "MEDIUM": 55, "HIGH": 75, "CRITICAL": 100}

BLOCK_PROBABILITY_THRESHOLD = 0.75
BLOCK_RISK_THRESHOLD = 75
CHALLENGE_RISK_THRESHOLD = 45
CHALLENGE_SIGNAL_THRESHOLD = 2
CHALLENGE_FLAGS = ("stat_is_velocity_anomaly", "stat_is_fraud_ring")

# Decision labels displayed on the dashboard.
BLOCKED = "🔴 DEFCON 1: CRITICAL BLOCK"
CHALLENGED = "🟡 DEFCON 2: REQUIRE OTP"
CLEARED = "🟢 DEFCON 4: CLEAR"

DECISION_COLUMNS = (
    "stat_signal_count",
    "composite_risk_score",
    "risk_band",
    "risk_reason",
    "final_ciso_decision",
)


def is_blocked_by_model() -> Column:
    """Return whether the model score alone meets the block threshold."""
    return F.col("ai_fraud_score") >= BLOCK_PROBABILITY_THRESHOLD


def with_decision(signals_df: DataFrame) -> DataFrame:
    """Add the signal count, the risk score from 0 to 100, its band and the final decision."""
    available_signals = _get_available_signals(signals_df)
    weighted_flags = [
        signal.points * F.col(signal.column)
        for signal in available_signals
        if signal.points
    ]
    clamped_score = F.least(
        F.greatest(
            sum(weighted_flags, MODEL_POINTS * F.col("ai_fraud_score")), F.lit(0.0)
        ),
        F.lit(100.0),
    )
    scored_df = signals_df.withColumns(
        {
            "stat_signal_count": sum(
                F.col(signal.column) for signal in available_signals if signal.counted
            ),
            "composite_risk_score": F.rint(clamped_score * 100) / 100,
        }
    )

    risk_score = F.col("composite_risk_score")
    risk_band = F.coalesce(
        *(
            F.when(risk_score <= upper_bound, name)
            for name, upper_bound in RISK_BAND_UPPER_BOUNDS.items()
        )
    )
    is_blocked = is_blocked_by_model() | (risk_score >= BLOCK_RISK_THRESHOLD)
    is_challenged = (
        F.col("has_top_score")
        | (risk_score >= CHALLENGE_RISK_THRESHOLD)
        | (F.greatest(*CHALLENGE_FLAGS) == 1)
        | (F.col("stat_signal_count") >= CHALLENGE_SIGNAL_THRESHOLD)
    )
    decision = (
        F.when(is_blocked, BLOCKED).when(is_challenged, CHALLENGED).otherwise(CLEARED)
    )
    return scored_df.withColumns(
        {"risk_band": risk_band, "final_ciso_decision": decision}
    )


def with_reason(signals_df: DataFrame) -> DataFrame:
    """Add `risk_reason`, listing a high model score, if any, and every triggered signal."""
    model_reason = F.format_string(
        "AI high score (%s)", F.format_number("ai_fraud_score", 2)
    )
    signal_reasons = (
        F.when(F.col(signal.column) == 1, signal.reason)
        for signal in _get_available_signals(signals_df)
    )
    reason_text = F.concat_ws(
        " | ", F.when(is_blocked_by_model(), model_reason), *signal_reasons
    )
    return signals_df.withColumn(
        "risk_reason",
        F.coalesce(F.nullif(reason_text, F.lit("")), F.lit(DEFAULT_REASON)),
    )


def _get_available_signals(signals_df: DataFrame) -> list[Signal]:
    """Return all signals, omitting the optional isolation forest signal if its column is missing."""
    return [
        signal
        for signal in SIGNALS
        if signal.column != "stat_is_iso_anomaly" or signal.column in signals_df.columns
    ]
