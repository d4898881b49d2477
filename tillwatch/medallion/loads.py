"""Chronological ordering of a table's loads. A load is the set of rows with the same `ingested_at`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns
from tillwatch.operators.history import Past, Timeline, with_measures


class LoadTimes:
    """The distinct load times of a table."""

    def __init__(self, rows: DataFrame):
        self._times = rows.select(
            *alias_columns(_all_loads=F.lit(True), loaded=F.unix_micros("ingested_at"))
        ).distinct()
        self.count = self._times.count()

    def in_sequence(self) -> DataFrame:
        """Return one row per load with its time (`loaded`), the `previous` load time and a zero-based `number`."""
        measures = {
            "previous": Past("max", "loaded"),
            "number": Past("count", "loaded"),
        }
        timeline = Timeline(["_all_loads"], ["loaded"])
        return with_measures(
            self._times, timeline, measures, most_rows=self.count
        ).drop("_all_loads")
