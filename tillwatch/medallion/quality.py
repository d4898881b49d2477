"""Data quality reports for raw records and the tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.clock import HOUR
from tillwatch.functions.columns import alias_columns, sum_where
from tillwatch.functions.text import is_placeholder, trim
from tillwatch.medallion.cleaning import (
    is_usable,
    with_money_fields,
    with_time_fields,
    nullify_placeholders,
)
from tillwatch.medallion.rules import BLOCK, Watchlists, with_rule_verdict

LATE_AFTER = 48 * HOUR


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile nulls, placeholders, padding, cardinality and maximum length of every string column in one scan.

    Values are pre-aggregated before the shuffle, so even a heavily skewed value is shuffled only
    once per task, and each string check runs once per distinct value.
    """
    value_counts_df = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    all_columns_df = df.sparkSession.tvf.explode(F.lit(df.columns)).toDF("column_name")
    metrics = alias_columns(
        total_rows=sum_where("count"),
        null_rows=sum_where("count", F.isnull("value")),
        placeholder_rows=sum_where("count", is_placeholder("value")),
        padded_rows=sum_where("count", F.col("value") != trim("value")),
        distinct_values=F.count("value"),
        max_length=F.max(F.length("value")).cast("long"),
    )
    return (
        value_counts_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*metrics)
    )


def reconcile_loads(raw_df: DataFrame) -> DataFrame:
    """Count the duplicate, valid, rejected, late-arriving and future-dated records in each load."""
    is_valid = is_usable()
    ingestion_lag = F.unix_micros("ingested_at") - F.unix_micros(
        "transaction_timestamp"
    )
    metrics = alias_columns(
        raw_rows=F.count("*"),
        repeated_rows=F.count("*") - F.count_distinct("transaction_id"),
        kept_rows=F.count_if(is_valid),
        rejected_rows=F.count_if(~is_valid),
        late_rows=F.count_if(is_valid & (ingestion_lag > LATE_AFTER)),
        future_rows=F.count_if(is_valid & (ingestion_lag < 0)),
        kept_amount=sum_where("amount_clean", is_valid),
    )
    return (
        with_money_fields(with_time_fields(raw_df)).groupBy("ingested_at").agg(*metrics)
    )


def measure_placeholder_impact(
    silver_df: DataFrame, watchlists: Watchlists
) -> DataFrame:
    """Count rows by their rule verdict and by the verdict they would get if placeholder postcodes were null."""
    baseline_df = with_rule_verdict(silver_df, watchlists).withColumnRenamed(
        "sql_baseline_flag", "verdict"
    )
    strict_df = with_rule_verdict(
        nullify_placeholders(baseline_df, ["billing_zip", "shipping_zip"]), watchlists
    )
    label = F.col("is_fraud")
    metrics = alias_columns(
        txn_rows=F.count("*"),
        fraud_rows=F.count_if(label == 1),
        honest_rows=F.count_if(label == 0),
    )
    return strict_df.groupBy(
        "verdict", F.col("sql_baseline_flag").alias("strict_verdict")
    ).agg(*metrics)


def reconcile_layers(silver_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Return silver and gold row counts and gold checksums per load. The counts match after a complete run."""
    gold_metrics = alias_columns(
        gold_rows=F.count("*"),
        distinct_txns=F.count_distinct("transaction_id"),
        velocity_24h_total=F.sum("velocity_24h"),
        device_risk_total=F.sum("device_risk_score"),
    )
    silver_counts_df = silver_df.groupBy("ingested_at").agg(
        F.count("*").alias("silver_rows")
    )
    return silver_counts_df.join(
        gold_df.groupBy("ingested_at").agg(*gold_metrics), "ingested_at", "full"
    ).fillna(0)


def query_catalog_layer_totals(
    spark: SparkSession, silver_table_name: str, gold_table_name: str
) -> DataFrame:
    """Query the catalog tables in plain SQL for row, transaction and amount totals per layer and load."""
    totals_sql = "ingested_at, count(*) AS txn_rows, zeroifnull(sum(amount_clean)) AS amount_total"
    distinct_sql = "ingested_at, count(DISTINCT transaction_id) AS distinct_txns"
    # Count distinct IDs separately: a single aggregation would shuffle every partial aggregate with each ID.
    query = f"""
        WITH totals AS (
            SELECT 'gold' AS layer, {totals_sql},
                count_if(sql_baseline_flag = :block) AS blocked_rows, sum(device_risk_score) AS device_risk_total
            FROM IDENTIFIER(:gold) GROUP BY ingested_at
            UNION ALL SELECT 'silver', {totals_sql}, NULL, NULL FROM IDENTIFIER(:silver) GROUP BY ingested_at
        ), ids AS (
            SELECT 'gold' AS layer, {distinct_sql} FROM IDENTIFIER(:gold) GROUP BY ingested_at
            UNION ALL SELECT 'silver', {distinct_sql} FROM IDENTIFIER(:silver) GROUP BY ingested_at
        )
        SELECT totals.layer, totals.ingested_at, txn_rows, distinct_txns, amount_total, blocked_rows, device_risk_total
        FROM totals JOIN ids ON totals.layer = ids.layer AND totals.ingested_at <=> ids.ingested_at"""
    return spark.sql(
        query, {"silver": silver_table_name, "gold": gold_table_name, "block": BLOCK}
    )
