"""Parquet tables with atomic writes.

Each write goes to a new directory under the table and becomes visible when a new manifest version is committed.
A failed write therefore leaves the table unchanged, and a table can be overwritten from its own data. Files are never
deleted: `superseded_folders` lists candidates for cleanup. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.functions import clock
from tillwatch.functions.parsing import parse_time
from tillwatch.functions.text import trim
from tillwatch.sources.folders import (
    ManifestLog,
    get_folder_size,
    list_matching_names,
    write_parquet,
)

# Streaming appends trigger compaction once a partition has this many segments.
MAX_SEGMENTS_PER_PARTITION = 8

# Spark's directory name for null partition values.
_NULL_PARTITION = "part=__HIVE_DEFAULT_PARTITION__"
# Used unless the session sets a codec. Rows are mostly IDs and addresses, which Spark's default Snappy compresses poorly.
_CODEC = "zstd"


class _PartitionSegment(NamedTuple):
    """A directory containing one partition's rows from a single write."""

    folder: str
    part: int | None
    newest_load: int | None = None


class _TableManifest(NamedTuple):
    written: bool = False
    pieces: Sequence[_PartitionSegment] = ()
    resets: int = 0
    views: Sequence[str] = ()
    batch_id: int = -1
    batch_folders: Sequence[str] = ()


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema. It is created on first write and reads as empty until then."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return self._contents().written

    def read(self, parts: Container[int | None] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes don't affect the result."""
        return self._read_if(lambda segment: parts is None or segment.part in parts)

    def no_rows(self) -> DataFrame:
        return self._scan([])

    def parts_of(self, rows: DataFrame) -> set[int | None]:
        """Return the distinct partition values of the given rows."""
        return (
            {None}
            if self._part is None
            else {
                partition
                for (partition,) in rows.select(self._part).distinct().collect()
            }
        )

    def expose_as(self, view: str) -> None:
        """Register the table as a catalog view for SQL clients. Each later write refreshes the view."""
        manifest = self._contents()
        self._point(view, manifest.pieces)
        if view not in manifest.views:
            self._versions.add(
                manifest._replace(views=[*manifest.views, view])._asdict()
            )

    def create_if_missing(self) -> None:
        if not self.exists():
            self._commit(self._contents())

    def replace(self, rows: DataFrame, gathered: bool = False) -> DataFrame:
        """Overwrite the table and return the written rows. See `append` for `gathered`."""
        return self._write(
            rows, lambda segment: True, gathered, resets=self._contents().resets + 1
        )

    def append(self, rows: DataFrame, gathered: bool = False) -> DataFrame:
        """Append to the table without modifying existing data, and return the written rows.

        Set `gathered` to skip the shuffle when each table partition's rows are already clustered in a few tasks.
        """
        return self._write(rows, gathered=gathered)

    def rewrite(
        self, parts: Container[int | None], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Transform and overwrite the given partitions, leaving the files of other partitions untouched."""
        self._write(transform(self.read(parts)), lambda segment: segment.part in parts)

    def compact(self, min_segments: int = 2) -> None:
        """Merge segments per partition. While over two remain, skip the largest if it exceeds the rest combined."""
        folders_by_partition = defaultdict(list)
        folders_to_compact = set()
        for segment in self._contents().pieces:
            folders_by_partition[segment.part].append(segment.folder)
        for folders in (
            folders
            for folders in folders_by_partition.values()
            if len(folders) >= min_segments
        ):
            folder_sizes = sorted(
                (get_folder_size(self.spark, f"{self.path}/{folder}"), folder)
                for folder in folders
            )
            while len(folder_sizes) > 2 and folder_sizes[-1][0] > sum(
                size for size, _ in folder_sizes[:-1]
            ):
                folder_sizes.pop()
            folders_to_compact.update(folder for _, folder in folder_sizes)
        if folders_to_compact:
            self._write(
                self._scan(folders_to_compact),
                lambda segment: segment.folder in folders_to_compact,
            )

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories. They are safe to delete once no job is reading or writing the table."""
        manifest = self._contents()
        referenced_folders = {
            *manifest.batch_folders,
            *(segment.folder for segment in manifest.pieces),
        }
        all_folders = (
            segment.folder
            for write_folder in self._versions.folders()
            for segment in self._pieces_in(write_folder)
        )
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def derived_path(self, name: str) -> str:
        """Return a path for data derived from this table. The path changes whenever the table is replaced."""
        return f"{self.path}/{name}-{self._contents().resets}"

    def has_batch(self, batch_id: int) -> bool:
        return batch_id <= self._contents().batch_id

    def append_batch(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently append a stream's latest micro-batch and return its stored rows."""
        if self.has_batch(batch_id):
            return self._scan(self._contents().batch_folders)
        written_df = self._write(rows, batch_id=batch_id)
        self.compact(MAX_SEGMENTS_PER_PARTITION)
        return written_df

    @property
    def _versions(self) -> ManifestLog:
        return ManifestLog(self.spark, self.path)

    @property
    def _part(self) -> Column | None:
        """The integer partition expression, or None if the table is unpartitioned."""
        return None

    def _contents(self) -> _TableManifest:
        manifest = _TableManifest(**(self._versions.latest() or {}))
        return manifest._replace(
            pieces=[_PartitionSegment(*segment) for segment in manifest.pieces]
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _read_if(self, wanted: Callable[[_PartitionSegment], bool]) -> DataFrame:
        return self._scan(
            segment.folder for segment in self._contents().pieces if wanted(segment)
        )

    def _write(
        self,
        rows: DataFrame,
        should_replace: Callable[[_PartitionSegment], bool] = lambda segment: False,
        gathered: bool = False,
        **manifest_updates,
    ) -> DataFrame:
        new_segments = self._store(
            rows.select(self.schema.names).to(self.schema), gathered
        )
        manifest = self._contents()
        folders = [segment.folder for segment in new_segments]
        if "batch_id" in manifest_updates:
            manifest_updates["batch_folders"] = folders
        retained_segments = [
            segment for segment in manifest.pieces if not should_replace(segment)
        ]
        self._commit(
            manifest._replace(
                pieces=retained_segments + new_segments, **manifest_updates
            )
        )
        return self._scan(folders)

    def _store(self, rows: DataFrame, gathered: bool) -> list[_PartitionSegment]:
        """Write rows as new segments. Rebalancing avoids a file per task in every partition; Spark splits large ones."""
        folder = self._versions.new_folder()
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", _CODEC)
        if self._part is None:
            write_parquet(rows, f"{self.path}/{folder}", codec=codec)
        else:
            rows = rows.withColumn("part", self._part)
            write_parquet(
                rows if gathered else rows.hint("rebalance", "part"),
                f"{self.path}/{folder}",
                "part",
                codec,
            )
        return self._pieces_in(folder)

    def _pieces_in(self, folder: str) -> list[_PartitionSegment]:
        if self._part is None:
            return [_PartitionSegment(folder, None)]
        return [
            _PartitionSegment(
                f"{folder}/{name}",
                None if name == _NULL_PARTITION else int(name.removeprefix("part=")),
            )
            for name in list_matching_names(self.spark, f"{self.path}/{folder}/part=*")
        ]

    def _commit(self, manifest: _TableManifest) -> None:
        self._versions.add(manifest._replace(written=True)._asdict())
        for view in manifest.views:
            self._point(view, manifest.pieces)

    def _point(self, view: str, pieces: Sequence[_PartitionSegment]) -> None:
        path_glob = (
            f"{self.path}/{{{','.join(segment.folder for segment in pieces)}}}".replace(
                "`", "``"
            )
        )
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        select_body = (
            f"* FROM parquet.`{path_glob}`" if pieces else f"{null_columns} WHERE false"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {select_body}")


@dataclass(frozen=True)
class DatePartitionedTable(Table):
    """An incrementally loaded table partitioned by the UTC date of a timestamp column, in days since the epoch."""

    dated_by: str = "transaction_timestamp"

    def cursor(self) -> int | None:
        """Return the latest ingestion time (high-water mark) in epoch microseconds, or None if there is none."""
        load_times = (segment.newest_load for segment in self._contents().pieces)
        return max(
            (load_time for load_time in load_times if load_time is not None),
            default=None,
        )

    def read_recent(self, after: int | None) -> DataFrame:
        """Read the segments that may contain rows ingested after the given time. Older rows aren't filtered out."""
        return self._read_if(
            lambda segment: after is None
            or segment.newest_load is not None
            and segment.newest_load > after
        )

    def read_last(self, span: int) -> DataFrame:
        """Read the latest date partition and those overlapping the `span` microseconds before it."""
        latest_day = max(
            (
                segment.part
                for segment in self._contents().pieces
                if segment.part is not None
            ),
            default=0,
        )
        return self.read(
            range((latest_day * clock.DAY - span) // clock.DAY, latest_day + 1)
        )

    @property
    def _part(self) -> Column:
        return clock.epoch_day(self._time(self.dated_by))

    def _time(self, name: str) -> Column:
        return (
            parse_time(trim(name))
            if self.schema[name].dataType == schemas.TEXT
            else F.col(name)
        )

    def _store(self, rows: DataFrame, gathered: bool) -> list[_PartitionSegment]:
        partitioned_by_load = self.dated_by == "ingested_at"
        observation = Observation()
        observed_df = rows.observe(
            observation, F.unix_micros(F.max(self._time("ingested_at"))).alias("newest")
        )
        # Data arrives one load at a time, so it is already clustered by ingestion date.
        segments = super()._store(observed_df, gathered or partitioned_by_load)
        max_load_time = observation.get["newest"] if segments else None

        def get_load_time_upper_bound(day: int | None) -> int | None:
            if not partitioned_by_load:
                return max_load_time
            return (
                None if day is None else min(max_load_time, (day + 1) * clock.DAY - 1)
            )

        return [
            segment._replace(newest_load=get_load_time_upper_bound(segment.part))
            for segment in segments
        ]


@dataclass(frozen=True)
class BucketedTable(Table):
    """A table hash-partitioned by key, so that key lookups scan only the matching partitions."""

    key: str
    buckets: int = 64

    @property
    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), self.buckets)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each micro-batch appends only changed rows, and reads return the latest row per key."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def read(self) -> DataFrame:
        return self._current().select(self.schema.names)

    def has_batch(self, batch_id: int) -> bool:
        return self._changes.has_batch(batch_id)

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert rows by key, skipping the batch if it has already been committed."""
        self._changes.append_batch(
            rows.withColumn("batch_id", F.lit(batch_id)), batch_id
        )

    def compact(self) -> None:
        """Compact the change log to the latest row per key to keep reads fast."""
        self._changes.replace(self._current())

    def superseded_folders(self) -> list[str]:
        return self._changes.superseded_folders()

    @property
    def _changes(self) -> Table:
        change_log_schema = StructType(
            self.schema.fields + schemas.fields(schemas.WHOLE, "batch_id")
        )
        return Table(self.spark, self.path, change_log_schema)

    def _current(self) -> DataFrame:
        value_columns = [
            name for name in self._changes.schema.names if name not in self.keys
        ]
        last_change = F.max_by(F.struct(*value_columns), "batch_id").alias(
            "last_change"
        )
        return (
            self._changes.read()
            .groupBy(*self.keys)
            .agg(last_change)
            .select(*self.keys, "last_change.*")
        )
