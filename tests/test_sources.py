"""Tests for warehouse tables, staging and file ingestion."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import create_df, get_partition_ids, rows_of
from tillwatch import schemas
from tillwatch.functions.clock import DAY
from tillwatch.sources.deliveries import ingest_files, read_raw_files
from tillwatch.sources.folders import CHECKPOINT_SETTING, stage, staging_scope

KEY_VALUE_SCHEMA = StructType(
    schemas.fields(schemas.TEXT, "key") + schemas.fields(schemas.WHOLE, "value")
)


def create_key_value_df(spark, **values):
    """Create a DataFrame that differs from `KEY_VALUE_SCHEMA` in column order, column count and integer width."""
    return spark.createDataFrame(
        [(value, key, 0) for key, value in values.items()],
        "value int, key string, extra int",
    )


def read_sorted_rows(table) -> list[tuple]:
    return sorted(rows_of(table.read()))


def test_append_and_replace_conform_to_table_schema(spark, warehouse):
    table = warehouse.table("pairs", KEY_VALUE_SCHEMA)
    assert not table.exists() and read_sorted_rows(table) == []
    table.create_if_missing()
    assert table.exists() and table.read().schema == KEY_VALUE_SCHEMA

    table.append(create_key_value_df(spark, a=1))
    assert rows_of(table.append(create_key_value_df(spark, b=2))) == [("b", 2)]
    table.create_if_missing()
    snapshot_df = table.read()
    table.replace(table.read().withColumn("value", F.col("value") * 10))
    assert read_sorted_rows(table) == [("a", 10), ("b", 20)]
    assert sorted(rows_of(snapshot_df)) == [("a", 1), ("b", 2)]


def test_view_is_refreshed_after_every_write(spark, warehouse):
    def query_view():
        return sorted(rows_of(spark.sql("SELECT key, value FROM live_pairs")))

    warehouse.table("pairs", KEY_VALUE_SCHEMA).expose_as("live_pairs")
    table = warehouse.table("pairs", KEY_VALUE_SCHEMA)
    assert query_view() == [] and not table.exists()
    table.append(create_key_value_df(spark, a=1))
    assert query_view() == [("a", 1)]
    table.replace(create_key_value_df(spark, b=2))
    table.append(create_key_value_df(spark, c=3))
    assert query_view() == [("b", 2), ("c", 3)]


def test_only_unreferenced_directories_are_superseded(spark, warehouse):
    table = warehouse.table("pairs", KEY_VALUE_SCHEMA)
    replaced_dirs = {
        str(Path(urlparse(file).path).parent)
        for file in table.append(create_key_value_df(spark, a=1)).inputFiles()
    }
    assert table.superseded_folders() == []
    table.replace(create_key_value_df(spark, b=2))
    table.append(create_key_value_df(spark, c=3))
    assert set(table.superseded_folders()) == replaced_dirs


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("pairs", KEY_VALUE_SCHEMA)
    table.append(create_key_value_df(spark, a=1))
    with pytest.raises(PySparkException):
        table.replace(
            create_key_value_df(spark, b=1, c=0).filter(
                F.assert_true(F.col("value") > 0).isNull()
            )
        )
    table.append(create_key_value_df(spark, d=4))
    assert read_sorted_rows(table) == [("a", 1), ("d", 4)]


@pytest.mark.parametrize(
    "keyed, expected",
    [(False, [("a", 1), ("a", 5), ("b", 2)]), (True, [("a", 5), ("b", 2)])],
)
def test_append_batch_is_idempotent_after_compaction(spark, warehouse, keyed, expected):
    table = (
        warehouse.keyed_table("pairs", KEY_VALUE_SCHEMA, "key")
        if keyed
        else warehouse.table("pairs", KEY_VALUE_SCHEMA)
    )
    table.append_batch(create_key_value_df(spark, a=1, b=2), 0)
    table.append_batch(create_key_value_df(spark, a=5), 1)
    table.compact()
    table.append_batch(create_key_value_df(spark, a=7), 1)
    assert read_sorted_rows(table) == expected


def test_dated_table_tracks_cursor_and_prunes_partitions_across_compaction(
    spark, warehouse
):
    def create_raw_df(*timestamps):
        return create_df(
            spark, schemas.RAW, [{"ingested_at": timestamp} for timestamp in timestamps]
        )

    raw = warehouse.raw
    assert raw.cursor() is None
    raw.append(create_raw_df("1970-01-02 00:00:00", " 1970-01-06 00:00:00"))
    raw.append(create_raw_df("1970-01-03 00:00:00"))
    raw.append(create_raw_df("unreadable"))
    assert raw.cursor() == 5 * DAY
    assert rows_of(raw.read_recent(3 * DAY).select("ingested_at")) == [
        (" 1970-01-06 00:00:00",)
    ]
    assert get_partition_ids(raw.read_recent(2 * DAY).inputFiles()) == {5}
    raw.append(create_raw_df("1970-01-02 08:00:00", "1970-01-06 00:00:00"))
    raw.compact()
    assert (
        raw.cursor(),
        raw.read().count(),
        get_partition_ids(raw.read_recent(2 * DAY).inputFiles()),
    ) == (5 * DAY, 6, {5})
    raw.replace(create_raw_df("1969-12-31 00:00:00"))
    assert raw.cursor() == -DAY


def test_staged_files_stay_in_checkpoint_dir_until_scope_exits(spark):
    unscoped_df = stage(spark.range(3))
    with staging_scope(spark):
        scoped_path = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert (
            scoped_path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
            and scoped_path.exists()
        )
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


def test_csv_and_json_ingestion_preserves_strings(spark, warehouse, tmp_path):
    # Synthetic edge cases for null handling, quoting and escaping.
    values = [
        None,
        "",
        "null",
        "007",
        " padded\t",
        'a,"b"',
        "back\\slash\\",
        "two\nlines\r\nor\rthree",
        "#é😀",
        '""',
    ]
    records = [
        dict.fromkeys(schemas.RAW.names, value) | {"transaction_id": f"t{i}"}
        for i, value in enumerate(values)
    ]

    def format_csv_line(cells):
        return (
            ",".join(
                "" if cell is None else '"' + cell.replace('"', '""') + '"'
                for cell in cells
            )
            + "\n"
        )

    (tmp_path / "csv").write_bytes(
        "".join(
            map(format_csv_line, [schemas.RAW.names, *map(dict.values, records)])
        ).encode()
    )
    (tmp_path / "json").write_text("\n".join(map(json.dumps, records)))
    paths_by_format = {
        file_format: str(tmp_path / file_format) for file_format in ("csv", "json")
    }
    ingested_df = ingest_files(
        paths_by_format, warehouse.table("raw", schemas.RAW_WITH_FORMAT)
    )
    expected = [
        record | {"file_format": file_format}
        for file_format in paths_by_format
        for record in records
    ]
    assert (
        ingested_df.orderBy("file_format", "transaction_id").toArrow().to_pylist()
        == expected
    )


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        (",".join(reversed(schemas.RAW.names)) + "\n") * 2
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_raw_files(spark, str(tmp_path), "csv").collect()
