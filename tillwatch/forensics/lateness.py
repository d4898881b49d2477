"""Per-load metrics for records that arrive too late for the sliding window used by live decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns, sum_where
from tillwatch.model.dataset import WINDOW
from tillwatch.operators.history import Past, Timeline, with_measures
from tillwatch.operators.skew import LookupTable
from tillwatch.sources.folders import stage


def late_arrivals(scored_df: DataFrame, window_micros: int = WINDOW) -> DataFrame:
    """Return each load's window start and the row count, fraud count and amount of transactions dated before it.

    The window starts (inclusive) `window_micros` before the latest event time in this or any earlier load.
    Live decisions evaluate late rows without customer history. Duplicates are counted.
    """
    df = scored_df.withColumn("loaded", F.unix_micros("ingested_at"))
    max_event_time = F.unix_micros(F.max("transaction_timestamp"))
    loads_df = stage(
        df.groupBy("loaded").agg(
            *alias_columns(newest=max_event_time, _all_loads=F.lit(True))
        )
    )
    load_count = loads_df.count()
    load_timeline = Timeline(["_all_loads"], ["loaded"])
    loads_df = with_measures(
        loads_df,
        load_timeline,
        {"newest_before": Past("max", "newest")},
        most_rows=load_count,
    )
    window_start = F.timestamp_micros(
        F.greatest("newest", "newest_before") - window_micros
    )
    window_start_lookup = LookupTable(
        loads_df.select("loaded", window_start.alias("window_start")),
        ["loaded"],
        load_count,
    )

    is_late = F.col("transaction_timestamp") < F.col("window_start")
    aggregations = alias_columns(
        arrived_rows=F.count("*"),
        late_rows=F.count_if(is_late),
        late_frauds=F.count_if(is_late & (F.col("is_fraud") == 1)),
        late_amount=sum_where("amount_clean", is_late),
    )
    return (
        window_start_lookup.join(df)
        .groupBy("ingested_at", "window_start")
        .agg(*aggregations)
    )
