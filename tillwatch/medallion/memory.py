"""History lookups for incoming rows that avoid a full scan of earlier loads.

Older loads are compacted into a digest: each customer's most recent transactions and each device's usage count.
Later transactions need nothing else from those loads, so a run reads only the digest and the recent loads. The old
files are read only when a late-arriving row overlaps the compacted history, and only for that customer or device.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.functions import clock
from tillwatch.functions.columns import bigint_literal, alias_columns
from tillwatch.medallion.features import (
    CUSTOMER_TIMELINE,
    HISTORY_INPUTS,
    NULL_TIME_SENTINEL,
    RECENT_TRANSACTIONS,
    with_epoch_second,
)
from tillwatch.operators.skew import LookupTable
from tillwatch.sources.tables import DatePartitionedTable, Table

COMPACTION_AGE = 30 * clock.DAY

# In each digest row, `_key` names the key column and `ingested_at` holds the compaction watermark.
_DIGEST_SCHEMA = StructType(
    schemas.select_fields(schemas.GOLD, *HISTORY_INPUTS).fields
    + schemas.fields(schemas.WHOLE, "_second _uses")
    + schemas.fields(schemas.TEXT, "_key")
)
_COMPACTIONS_PER_PERIOD = 4


def to_digest_rows(df: DataFrame) -> DataFrame:
    """Convert transactions to the digest format, each with a usage count of 1."""
    return with_epoch_second(df.select(*HISTORY_INPUTS)).withColumn(
        "_uses", bigint_literal(1)
    )


def get_recent_transactions(df: DataFrame) -> DataFrame:
    """Return each customer's most recent transactions. Spark applies the limit per task before the shuffle."""
    recency_rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(*map(F.desc, CUSTOMER_TIMELINE.order))
    )
    return (
        df.withColumn("_from_end", recency_rank)
        .filter(F.col("_from_end") <= RECENT_TRANSACTIONS)
        .drop("_from_end")
    )


@dataclass(frozen=True)
class LoadHistory:
    """A table's loads up to `last_load`, optionally preceded by older `inherited` rows."""

    table: DatePartitionedTable
    last_load: int | None
    inherited: DataFrame | None = None
    settled_after: int = COMPACTION_AGE

    def settle(self) -> None:
        """Compact newly eligible loads into the digest, if the watermark would advance enough to justify a write."""
        if self.last_load is None:
            return
        watermark = self._folded_up_to()
        cutoff = self.last_load - self.settled_after
        if (
            watermark is not None
            and cutoff - watermark <= self.settled_after // _COMPACTIONS_PER_PERIOD
        ):
            return
        has_null_time = F.col("_second") == NULL_TIME_SENTINEL
        new_df = self._loaded(watermark, cutoff)
        customers_df, devices_df = (
            self._digest_of(key_col).unionByName(new_df)
            for key_col in ("customer_id", "device_id")
        )
        customers_df = customers_df.filter(has_null_time).unionByName(
            get_recent_transactions(customers_df.filter(~has_null_time))
        )
        devices_df = devices_df.groupBy("device_id", has_null_time).agg(
            *alias_columns(_second=F.max("_second"), _uses=F.sum("_uses"))
        )
        digest_df = customers_df.withColumn("_key", F.lit("customer_id"))
        digest_df = digest_df.unionByName(
            devices_df.withColumn("_key", F.lit("device_id")), allowMissingColumns=True
        )
        self._digest.replace(
            digest_df.withColumn("ingested_at", clock.timestamp_literal(cutoff))
        )

    def recall(self, start_times: LookupTable) -> DataFrame:
        """Return history for the given customers or devices, exact for features from each key's `_from` second onward."""
        [key_col], watermark = start_times.keys, self._folded_up_to()
        history_df = self._loaded(watermark, self.last_load)
        if watermark is not None:
            digest_df = self._digest_of(key_col)
            overlaps_lookback = (
                F.col("_second") >= F.col("_from") - clock.SECONDS_PER_DAY
            )
            late_keys = LookupTable(
                start_times.join(digest_df, "inner")
                .filter(overlaps_lookback)
                .select(key_col)
                .distinct(),
                [key_col],
            )
            if not late_keys.table.isEmpty():
                digest_df = late_keys.join(digest_df, "left_anti").unionByName(
                    late_keys.search(self._loaded(None, watermark))
                )
            history_df = history_df.unionByName(digest_df)
        return start_times.join(history_df, "inner")

    @property
    def _digest(self) -> Table:
        return Table(
            self.table.spark, self.table.derived_path("digest"), _DIGEST_SCHEMA
        )

    def _digest_of(self, key_col: str) -> DataFrame:
        return self._digest.read().filter(F.col("_key") == key_col).drop("_key")

    def _folded_up_to(self) -> int | None:
        first_row = self._digest.read().select(F.unix_micros("ingested_at")).first()
        return first_row[0] if first_row else None

    def _loaded(self, after: int | None, up_to: int | None) -> DataFrame:
        load_time = F.col("ingested_at")
        df = self.table.read_recent(after).select(*HISTORY_INPUTS)
        df = df.filter(load_time <= clock.timestamp_literal(up_to))
        if self.inherited is not None:
            inherited_df = (
                self.inherited
                if up_to is None
                else self.inherited.filter(load_time <= clock.timestamp_literal(up_to))
            )
            df = df.unionByName(inherited_df.select(*HISTORY_INPUTS))
        return to_digest_rows(
            df
            if after is None
            else df.filter(load_time > clock.timestamp_literal(after))
        )
