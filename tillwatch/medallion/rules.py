"""Watchlists, static threat rules and the four-level rule-based verdict."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import clock
from tillwatch.functions.columns import bigint_literal, flag, alias_columns, sum_where
from tillwatch.operators.skew import LookupTable


class WatchlistRule(NamedTuple):
    """A rule that matches when `column` equals a listed value and the amount is under `below_amount`, if set."""

    flag_name: str
    column: str
    below_amount: float | None = None

    def applies(self) -> Column:
        return (
            F.lit(True)
            if self.below_amount is None
            else F.col("amount_clean") < self.below_amount
        )


# The rule for each kind of watchlist entry. Very small amounts on a targeted BIN indicate card testing.
WATCHLIST_RULES = {
    "bad_ip": WatchlistRule("is_bad_ip", "ip_address"),
    "drop_address": WatchlistRule("is_drop_house", "shipping_address"),
    "target_bin": WatchlistRule("is_bin_attack", "card_bin", below_amount=5),
}
BOT_USER_AGENT = "python-requests/2.26.0"
LAST_NIGHT_HOUR = 5
REVIEW_AMOUNT_THRESHOLD = 2500

# The verdicts, from most to least severe.
BLOCK = "DEFCON 1: CRITICAL BLOCK"
CHALLENGE = "DEFCON 2: REQUIRE OTP"
REVIEW = "DEFCON 3: MANUAL REVIEW"
CLEAR = "DEFCON 4: CLEAR"

BLOCKING_FLAGS = (
    "is_bot_agent",
    *(rule.flag_name for rule in WATCHLIST_RULES.values()),
)
RULE_COLUMNS = (*BLOCKING_FLAGS, "is_midnight_ghost", "sql_baseline_flag")

MAX_INLINE_ENTRIES = 2_000


class Watchlists:
    """Watchlist values by kind. Small lists are inlined as `isin` predicates; larger ones are joined."""

    def __init__(
        self, entries_df: DataFrame, max_inline_entries: int = MAX_INLINE_ENTRIES
    ):
        first_entries = entries_df.take(max_inline_entries + 1)
        self._set_tests: dict[str, Column] = {}
        self._lookups: list[LookupTable] = []
        for kind, rule in WATCHLIST_RULES.items():
            if len(first_entries) <= max_inline_entries:
                values = sorted(
                    {
                        entry.listed_value
                        for entry in first_entries
                        if entry.kind == kind
                    }
                )
                self._set_tests[f"_on_{kind}"] = F.col(rule.column).isin(values)
            else:
                values_df = entries_df.filter(F.col("kind") == kind).select(
                    F.col("listed_value").alias(rule.column)
                )
                self._lookups.append(
                    LookupTable(
                        values_df.distinct().withColumn(f"_on_{kind}", F.lit(True)),
                        [rule.column],
                    )
                )

    def mark(self, df: DataFrame, source: DataFrame | None = None) -> DataFrame:
        """Add `_on_<kind>` for each kind: true for a listed value, otherwise false or null."""
        marked_df = df.withColumns(self._set_tests)
        for lookup in self._lookups:
            marked_df = lookup.join(marked_df, source=df if source is None else source)
        return marked_df


def with_rule_verdict(
    silver_df: DataFrame, watchlists: Watchlists, source: DataFrame | None = None
) -> DataFrame:
    """Add the five threat flags and `sql_baseline_flag` to a batch or streaming DataFrame.

    If `silver_df` is expensive to compute, pass a cheaper DataFrame of the same rows as `source` for skew detection.
    """
    flags = {
        "is_bot_agent": flag(F.col("user_agent") == BOT_USER_AGENT),
        **{
            rule.flag_name: flag(F.col(f"_on_{kind}") & rule.applies())
            for kind, rule in WATCHLIST_RULES.items()
        },
        "is_midnight_ghost": flag(
            clock.hour_of_day("transaction_timestamp") <= LAST_NIGHT_HOUR
        ),
    }
    verdict = (
        F.when(F.greatest(*BLOCKING_FLAGS) == 1, BLOCK)
        .when(
            (F.col("is_midnight_ghost") == 1)
            | (F.col("billing_zip") != F.col("shipping_zip")),
            CHALLENGE,
        )
        .when(F.col("amount_clean") > REVIEW_AMOUNT_THRESHOLD, REVIEW)
        .otherwise(CLEAR)
    )
    flagged_df = (
        watchlists.mark(silver_df, source)
        .withColumns(flags)
        .drop(*(f"_on_{kind}" for kind in WATCHLIST_RULES))
    )
    return flagged_df.withColumn("sql_baseline_flag", verdict)


def count_watchlist_hits(silver_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Aggregate the transactions and fraud matched by each watchlist entry, including entries with no hits."""
    join_keys = ["kind", "listed_value"]
    candidate_structs = [
        F.struct(
            *alias_columns(
                kind=F.lit(kind),
                listed_value=F.when(rule.applies(), F.col(rule.column)),
            )
        )
        for kind, rule in WATCHLIST_RULES.items()
    ]
    metric_inputs = ("customer_id", "is_fraud", "amount_clean", "transaction_timestamp")
    candidates_df = silver_df.select(
        F.inline(F.array(*candidate_structs)), F.lit(True).alias("hit"), *metric_inputs
    )
    hits_df = LookupTable(entries_df.select(join_keys), join_keys).join(
        candidates_df, "left_semi"
    )
    metrics = alias_columns(
        hits=F.count("hit"),
        customers=F.count_distinct("customer_id"),
        fraud_hits=F.count_if(F.col("is_fraud") == 1),
        amount_total=sum_where("amount_clean"),
        last_hit=F.max("transaction_timestamp"),
    )
    return (
        hits_df.unionByName(entries_df.select(join_keys), allowMissingColumns=True)
        .groupBy(join_keys)
        .agg(*metrics)
    )


def compute_recall_by_window(
    screened_df: DataFrame, latest_time: int | None, window_length: int
) -> DataFrame:
    """Compute the rule verdict's fraud block rate and recall per window, counting back from `latest_time`."""
    end_time = bigint_literal(latest_time)
    verdict = F.col("sql_baseline_flag")
    is_fraud = F.col("is_fraud") == 1
    window_number = (
        clock.whole_periods(
            end_time - F.unix_micros("transaction_timestamp") - 1, window_length
        )
        + 1
    )
    window_cols = alias_columns(
        window_no=window_number,
        window_start=F.timestamp_micros(end_time - window_number * window_length),
    )
    counts = alias_columns(
        txn_rows=F.count("*"),
        fraud_rows=F.count_if(is_fraud),
        frauds_blocked=F.count_if(is_fraud & (verdict == BLOCK)),
        frauds_caught=F.count_if(is_fraud & (verdict != CLEAR)),
        honest_blocked=F.count_if((F.col("is_fraud") == 0) & (verdict == BLOCK)),
    )
    rates = {
        "block_rate": F.try_divide("frauds_blocked", "fraud_rows"),
        "fraud_recall": F.try_divide("frauds_caught", "fraud_rows"),
    }
    return (
        screened_df.dropna(subset="transaction_timestamp")
        .groupBy(window_cols)
        .agg(*counts)
        .withColumns(rates)
    )
