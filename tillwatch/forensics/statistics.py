"""Statistics that compare a transaction with the same customer's other transactions.

Each statistic declares the history measures it uses, so any combination shares one shuffle and
one sort. They read the derived columns added by `window.with_statistic_inputs`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import clock
from tillwatch.functions.columns import flag
from tillwatch.functions.numeric import poisson_tail
from tillwatch.medallion.rules import LAST_NIGHT_HOUR
from tillwatch.operators.history import (
    CountUpTo,
    Entropy,
    Past,
    PastMean,
    PastQuantile,
    PastRank,
    PastSpread,
    PastStddev,
    Previous,
    Statistic,
    Timeline,
    Total,
    uses,
    with_statistics,
)
from tillwatch.operators.history.order_statistics import WANTED

CUSTOMER_TIMELINE = Timeline(["group_key"], ["micros", "transaction_id"])

# Floating-point tolerance: smaller differences don't trigger flags or contribute to scores.
EPSILON = 1e-9
# Placeholder for the previous merchant or category on a customer's first transaction.
FIRST_TXN_MARKER = "FIRST_TXN"
# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 0.6745
MIN_HOURLY_RATE = 0.01
MIN_PVALUE = 1e-300

# Thresholds for the anomaly flags.
MIN_HISTORY_ROWS = 3
IQR_MULTIPLIER = 1.5
ZSCORE_THRESHOLD = 3
ROBUST_ZSCORE_THRESHOLD = 3.5
PERCENTILE_THRESHOLD = 98
BURST_SIZE_THRESHOLD = 5
BURST_PVALUE_THRESHOLD = 0.01
HOUR_DEVIATION_THRESHOLD = 2
HIGH_DIGIT_RATIO_THRESHOLD = 0.5
ROUND_AMOUNT_STEP = 100
REPORTING_STEP, JUST_UNDER = 500, 10

OutputColumns = dict[str, Column]

_PAST_ROW_COUNT = Past("count", "micros")
_CUSTOMER_ROW_COUNT = Total("count", "micros")
_COUNT_BEFORE_LAST_HOUR = CountUpTo(clock.HOUR)


def compute_customer_statistics(
    prepared_df: DataFrame,
    statistics: Sequence[Statistic],
    keep: Sequence[str] = (),
    most_rows: int | None = None,
) -> DataFrame:
    """Return one row per transaction with its ID, the `keep` columns and the outputs of the statistics."""
    timeline = CUSTOMER_TIMELINE
    output_cols = dict.fromkeys(["transaction_id", *keep])
    measure_cols = (
        measure.column
        for statistic in statistics
        for measure in statistic.measures
        if measure.column
    )
    temp_cols = sorted(
        {*timeline.keys, *timeline.order, *measure_cols} - output_cols.keys()
    )
    return with_statistics(
        prepared_df.select(*output_cols, *temp_cols),
        timeline,
        statistics,
        most_rows=most_rows,
    ).drop(*temp_cols)


def compute_statistics_where(
    wanted: Column,
    prepared_df: DataFrame,
    statistics: Sequence[Statistic],
    keep: Sequence[str],
    most_rows: int | None,
) -> DataFrame:
    """Run `compute_customer_statistics` for rows matching `wanted`.

    The other rows serve as history and carry only the columns needed by the measures.
    """
    passthrough_struct = F.struct(
        *(name for name in dict.fromkeys(keep) if name != "transaction_id")
    )
    marked_df = prepared_df.withColumns(
        {WANTED: wanted.eqNullSafe(True), "_kept": F.when(wanted, passthrough_struct)}
    )
    stats_df = compute_customer_statistics(
        marked_df, statistics, [WANTED, "_kept"], most_rows
    )
    return stats_df.filter(WANTED).select("*", "_kept.*").drop(WANTED, "_kept")


def exceeds(value: Column, threshold: Column | float) -> Column:
    return value - threshold > EPSILON


def structuring_flags() -> OutputColumns:
    """Flag round amounts and amounts just below a multiple of `REPORTING_STEP`. Requires no history."""
    rounded_amount = F.rint("amount")
    return {
        "stat_is_round_amount": flag(rounded_amount % ROUND_AMOUNT_STEP == 0),
        "stat_is_structuring": flag(
            rounded_amount % REPORTING_STEP >= REPORTING_STEP - JUST_UNDER
        ),
    }


def _standard_score(value: Column, mean: Column, deviation: Column) -> Column:
    """Return the z-score, or 0 if the history has no variance."""
    score = F.nanvl(F.try_divide(value - mean, deviation), F.lit(0.0))
    return F.when(F.abs(score) > EPSILON, score).otherwise(0.0)


# Point-in-time statistics: these only look back, so later transactions never change them.


@uses(_PAST_ROW_COUNT)
def place_in_history(past_rows: Column) -> OutputColumns:
    return {"past_rows": past_rows}


@uses(PastMean("amount"), PastStddev("amount"))
def zscore(mean: Column, deviation: Column) -> OutputColumns:
    score = _standard_score(F.col("amount"), mean, deviation)
    return {
        "stat_zscore": score,
        "stat_is_zscore_anomaly": flag(exceeds(F.abs(score), ZSCORE_THRESHOLD)),
    }


@uses(PastQuantile("amount", 0.5), PastSpread("amount"))
def robust_zscore(median: Column, spread: Column) -> OutputColumns:
    """Compute the modified z-score from the median and MAD, which is robust to earlier outliers."""
    difference = F.col("amount") - median
    score = F.when(
        (spread >= EPSILON) & (F.abs(difference) >= EPSILON),
        MAD_TO_SIGMA * difference / spread,
    ).otherwise(0.0)
    return {
        "stat_modified_zscore": score,
        "stat_is_mad_anomaly": flag(exceeds(F.abs(score), ROBUST_ZSCORE_THRESHOLD)),
    }


@uses(_PAST_ROW_COUNT, PastRank("amount"))
def running_percentile(past_rows: Column, past_not_above: Column) -> OutputColumns:
    """Compute the fraction of amounts so far, including the current one, that are at or below the current amount."""
    row_count = past_rows + 1
    rank = past_not_above + 1
    is_top_percentile = 100 * rank > PERCENTILE_THRESHOLD * row_count
    return {
        "stat_amount_percentile": rank / row_count,
        "stat_is_top_percentile": flag(is_top_percentile),
    }


@uses(_PAST_ROW_COUNT, _COUNT_BEFORE_LAST_HOUR)
def hourly_velocity(past_rows: Column, before_last_hour: Column) -> OutputColumns:
    last_hour_count = past_rows + 1 - before_last_hour
    return {
        "stat_txns_last_1h": last_hour_count,
        "stat_is_velocity_anomaly": flag(last_hour_count >= BURST_SIZE_THRESHOLD),
    }


@uses(
    _PAST_ROW_COUNT,
    _COUNT_BEFORE_LAST_HOUR,
    Past("min", "micros"),
    Past("max", "micros"),
)
def poisson_burst(
    past_rows: Column,
    before_last_hour: Column,
    first_time: Column,
    previous_time: Column,
) -> OutputColumns:
    """Compute the upper-tail Poisson p-value of the last hour's count, given the customer's historical hourly rate."""
    history_hours = F.greatest((previous_time - first_time) / clock.HOUR, F.lit(1.0))
    rate = F.greatest(past_rows / history_hours, F.lit(MIN_HOURLY_RATE))
    p_value = poisson_tail(past_rows + 1 - before_last_hour, rate)
    return {
        "hourly_rate": rate,
        "stat_poisson_pvalue": F.when(p_value >= MIN_PVALUE, p_value).otherwise(0.0),
        "stat_is_poisson_anomaly": flag(p_value < BURST_PVALUE_THRESHOLD),
    }


@uses(PastMean("hour"), PastStddev("hour"))
def odd_hour(mean: Column, deviation: Column) -> OutputColumns:
    abs_zscore = F.abs(_standard_score(F.col("hour"), mean, deviation))
    is_unusual_hour = (F.col("hour") <= LAST_NIGHT_HOUR) & exceeds(
        abs_zscore, HOUR_DEVIATION_THRESHOLD
    )
    return {
        "stat_hour_deviation": abs_zscore,
        "stat_is_odd_hour": flag(is_unusual_hour),
    }


@uses(PastMean("amount"), PastMean("balance"))
def spend_cosine(usual_amount: Column, usual_balance: Column) -> OutputColumns:
    """Compute the cosine similarity between the (amount, balance) vector and its historical mean.

    Both vectors are normalized to unit length first to prevent overflow.
    """

    def normalize(amount: Column, balance: Column) -> tuple[Column, Column]:
        norm = F.hypot(amount, balance)
        return F.try_divide(amount, norm), F.try_divide(balance, norm)

    current = normalize(F.col("amount"), F.col("balance"))
    baseline = normalize(
        F.coalesce(usual_amount, "amount"), F.coalesce(usual_balance, "balance")
    )
    return {
        "stat_cosine_similarity": F.zeroifnull(
            current[0] * baseline[0] + current[1] * baseline[1]
        )
    }


def build_transition_statistic(column: str) -> Statistic:
    """Build a statistic for the transition from a string column's previous value to its current value."""

    @uses(Previous(column))
    def transition(previous: Column) -> OutputColumns:
        return {
            "behavior_path": F.concat(
                F.coalesce(previous, F.lit(FIRST_TXN_MARKER)), F.lit(" -> "), column
            )
        }

    return transition


merchant_path = build_transition_statistic("merchant_name")


@uses(Previous("merchant_category_code"))
def category_move(previous: Column) -> OutputColumns:
    return {
        "from_category": F.coalesce(previous, F.lit(FIRST_TXN_MARKER)),
        "to_category": F.col("merchant_category_code"),
    }


# Look-ahead statistics: these also use the customer's later transactions in the window.


@uses(_CUSTOMER_ROW_COUNT)
def sample_size(customer_rows: Column) -> OutputColumns:
    return {"stat_low_sample_size": flag(customer_rows < MIN_HISTORY_ROWS)}


@uses(_CUSTOMER_ROW_COUNT, PastQuantile("amount", 0.25), PastQuantile("amount", 0.75))
def quartile_fence(
    customer_rows: Column, lower: Column, upper: Column
) -> OutputColumns:
    upper_fence = upper + IQR_MULTIPLIER * (upper - lower)
    is_outlier = (customer_rows >= MIN_HISTORY_ROWS) & exceeds(
        F.col("amount"), upper_fence
    )
    return {"upper_limit": upper_fence, "stat_is_iqr_anomaly": flag(is_outlier)}


@uses(Entropy("merchant_category_code", smoothing=1e-9))
def category_entropy(entropy: Column) -> OutputColumns:
    return {"stat_behavior_entropy": entropy}


@uses(_CUSTOMER_ROW_COUNT, Total("sum", "has_high_digit"))
def benford(customer_rows: Column, high_digit_rows: Column) -> OutputColumns:
    """Flag customers with too many amounts starting with 7, 8 or 9. Benford's law predicts about one in six."""
    high_digit_ratio = high_digit_rows / customer_rows
    return {
        "stat_benford_hi_ratio": high_digit_ratio,
        "stat_is_benford_anomaly": flag(high_digit_ratio > HIGH_DIGIT_RATIO_THRESHOLD),
    }
