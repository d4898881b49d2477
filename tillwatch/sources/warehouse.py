"""Storage layout for a deployment's tables and model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.sources.folders import new_folder
from tillwatch.sources.tables import (
    BucketedTable,
    DatePartitionedTable,
    UpsertTable,
    Table,
)


@dataclass(frozen=True)
class Warehouse:
    """A root directory with one subdirectory per table. Nothing is created until the first write."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Return the warehouse at `root`, defaulting to a new empty one under the cluster's shared directory."""
        return cls(spark, root or new_folder(spark, "warehouse"))

    def table(self, name: str, schema: StructType) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema)

    def dated_table(
        self,
        name: str,
        schema: StructType,
        timestamp_column: str = "transaction_timestamp",
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.root}/{name}", schema, timestamp_column
        )

    def bucketed_table(self, name: str, schema: StructType, key: str) -> BucketedTable:
        return BucketedTable(self.spark, f"{self.root}/{name}", schema, key)

    def keyed_table(self, name: str, schema: StructType, *keys: str) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.root}/{name}", schema, keys)

    def expose(self, prefix: str = "tillwatch_") -> dict[str, str]:
        """Register silver, gold and published as catalog views and return their names, such as `tillwatch_gold`."""
        views = {
            table_name: f"{prefix}{table_name}"
            for table_name in ("silver", "gold", "published")
        }
        for table_name, view in views.items():
            getattr(self, table_name).expose_as(view)
        return views

    @property
    def raw(self) -> DatePartitionedTable:
        return self.dated_table("raw", schemas.RAW, "ingested_at")

    @property
    def quarantine(self) -> Table:
        return self.table("quarantine", schemas.QUARANTINE)

    @property
    def silver(self) -> DatePartitionedTable:
        return self.dated_table("silver", schemas.SILVER, "ingested_at")

    @property
    def gold(self) -> DatePartitionedTable:
        return self.dated_table("gold", schemas.GOLD)

    @property
    def published(self) -> Table:
        return self.table("published", schemas.PUBLISHED)

    @property
    def model_path(self) -> str:
        return f"{self.root}/model"
