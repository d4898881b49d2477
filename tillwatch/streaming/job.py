"""Structured Streaming job that writes a stream to its sink table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions import clock
from tillwatch.session import session_defaults
from tillwatch.sources.folders import stage, staging_scope
from tillwatch.sources.tables import UpsertTable, Table

# These jobs accept arbitrarily late data, so their state never expires and must be stored on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STEPS_PER_BATCH = 2**32


@dataclass(frozen=True)
class StreamJob:
    """Writes each micro-batch of `rows` to `sink`, applying the optional `per_batch` transform first.

    Writes are idempotent per batch ID, and the checkpoint is stored in the sink's directory, so
    the two stay in sync. An upsert sink is compacted periodically. With `load_by_load`, the
    loads in a micro-batch are written sequentially, as if each were a separate batch.
    """

    rows: DataFrame
    sink: Table | UpsertTable
    per_batch: Callable[[DataFrame, int], DataFrame] | None = None
    batches_per_compaction: int = 100
    load_by_load: bool = False

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or with `availableNow` by default."""
        writer = (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.sink.path}/_checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._write)
        )
        with session_defaults(self.rows.sparkSession, _STATE_STORE_SETTINGS):
            return writer.start()

    def drain(self) -> DataFrame:
        """Process all available data and return the contents of the sink."""
        self.start().awaitTermination()
        return self.sink.read()

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(batch_df.sparkSession):
            steps = (
                enumerate(_iter_loads(batch_df), batch_id * _STEPS_PER_BATCH)
                if self.load_by_load
                else [(batch_id, batch_df)]
            )
            for step_id, step_df in steps:
                self._write_step(step_df, step_id)
        if (
            isinstance(self.sink, UpsertTable)
            and (batch_id + 1) % self.batches_per_compaction == 0
        ):
            self.sink.compact()

    def _write_step(self, step_df: DataFrame, step_id: int) -> None:
        if self.sink.has_batch(step_id):
            # A replayed batch must still be consumed so that its state is committed.
            step_df.write.format("noop").mode("append").save()
            return
        with staging_scope(step_df.sparkSession):
            self.sink.append_batch(
                self.per_batch(step_df, step_id) if self.per_batch else step_df, step_id
            )


def _iter_loads(batch_df: DataFrame) -> Iterator[DataFrame]:
    """Yield a batch's loads in ingestion order. The batch is sorted and staged so each load reads only its own rows."""
    staged_df = stage(batch_df.sortWithinPartitions("ingested_at"))
    load_times_df = (
        staged_df.select(F.unix_micros("ingested_at").alias("loaded"))
        .distinct()
        .orderBy("loaded")
    )
    for (ingested_at_micros,) in load_times_df.toLocalIterator():
        yield staged_df.filter(
            F.col("ingested_at").eqNullSafe(clock.timestamp_literal(ingested_at_micros))
        )
