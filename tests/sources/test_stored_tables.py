"""Tests for stored tables under failed and repeated writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from fleetsentry.sources.appends import append_once
from fleetsentry.sources.snapshots import SnapshotTable
from fleetsentry.sources.tables import read_parquet_or_empty
from tests.builders import make_df
from tests.comparison import collect_sorted_values

SCHEMA = "key string, part int, value int"


def with_failing_column(df):
    return df.withColumn("value", raise_error("made-up failure").cast("int"))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    df = make_df(spark, SCHEMA, [("a", 1, 1)])
    table.replace(df)

    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(with_failing_column(df))

    reopened_table = SnapshotTable(spark, str(tmp_path))
    assert collect_sorted_values(reopened_table.read(), "value") == [1]
    reopened_table.upsert(make_df(spark, SCHEMA, [("b", 1, 2)]), ["key"])
    assert collect_sorted_values(reopened_table.read(), "value") == [1, 2]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), partition_by="part")
    table.replace(make_df(spark, SCHEMA, [("a", 1, 1), ("b", None, 2), ("c", None, 3)]))
    unaffected_files = table.read(lambda partition: partition == "1").inputFiles()

    table.upsert(make_df(spark, SCHEMA, [("b", None, 20), ("d", 2, 4)]), ["key"])

    assert collect_sorted_values(table.read(), "key", "value") == [
        ("a", 1),
        ("b", 20),
        ("c", 3),
        ("d", 4),
    ]
    assert (
        table.read(lambda partition: partition == "1").inputFiles() == unaffected_files
    )


def test_writer_removes_only_its_own_old_versions(spark, tmp_path):
    df = make_df(spark, SCHEMA, [("a", 1, 1)])
    SnapshotTable(spark, str(tmp_path)).replace(df)
    (other_writer_version,) = tmp_path.glob("version=*")

    table = SnapshotTable(spark, str(tmp_path))
    for _ in range(12):
        table.replace(df)
    assert len(list(tmp_path.glob("version=*"))) == 11
    table.discard_own_history()

    assert list(map(Path, table.unused_folders())) == [other_writer_version]
    assert collect_sorted_values(table.read(), "key") == ["a"]


def test_append_once_is_atomic_and_idempotent(spark, tmp_path):
    path = str(tmp_path)
    df = make_df(spark, SCHEMA, [("a", 1, 1)])
    with pytest.raises(PySparkException, match="made-up failure"):
        append_once(with_failing_column(df), path, "first")
    assert (
        collect_sorted_values(read_parquet_or_empty(spark, path, SCHEMA), "key") == []
    )

    for load_id in ("first", "first", "second"):
        append_once(df, path, load_id)

    assert collect_sorted_values(read_parquet_or_empty(spark, path, SCHEMA), "key") == [
        "a",
        "a",
    ]
