"""Tests for atomic writes to versioned tables."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from stockflow.sinks import table as table_module
from stockflow.sinks.table import VersionedTable, replace_if_newer, publish
from tests.tables import MONDAY, TUESDAY, row_counts

SCHEMA = "day date, key int, value int"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA, ["day", "key"], "day")


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def test_unwritten_table_is_empty(spark, table):
    assert not table.exists()
    assert table.read().collect() == []
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, table.path)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path)
    publish(spark.range(2), path)
    failing_col = when(col("id") < 9, col("id")).otherwise(raise_error("stopped"))
    with pytest.raises(PySparkException):
        publish(spark.range(10).select(failing_col.alias("id")), path)
    assert VersionedTable.open(spark, path).read().count() == 2

    assert publish(spark.range(5), path).count() == 5
    obsolete = VersionedTable.open(spark, path).obsolete_folders()
    assert len(obsolete) == 2 and all(Path(folder).exists() for folder in obsolete)


def test_upsert_rejects_schema_mismatch(table, frame):
    df = frame((MONDAY, 1, 1))
    for invalid_df in (df.drop("value"), df.withColumn("value", lit("1"))):
        with pytest.raises(ValueError, match="differ"):
            table.upsert(invalid_df)
    assert not table.exists()


def test_merge_writes_only_changed_rows(spark, table, frame):
    table.replace(frame((MONDAY, 1, 5), (MONDAY, 2, 5), (TUESDAY, 1, 5)))
    table.merge(
        frame((MONDAY, 1, 4), (MONDAY, 2, 6), (MONDAY, 3, 1)), replace_if_newer("value")
    )
    changed_rows = {(MONDAY, 2, 6), (MONDAY, 3, 1)}
    assert set(row_counts(table.read())) == {
        (MONDAY, 1, 5),
        (TUESDAY, 1, 5),
        *changed_rows,
    }
    latest_version_df = spark.read.parquet(str(max(Path(table.path).iterdir())))
    assert set(row_counts(latest_version_df, "day", "key", "value")) == changed_rows


def test_compaction_preserves_upserts_and_deletes(spark, table, frame, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_VERSIONS", 3)
    rng = random.Random(1)
    expected_state = {
        (day, key): key for day in (MONDAY, TUESDAY) for key in range(5_000)
    }
    table.replace(frame(*((*key, value) for key, value in expected_state.items())))
    base_version_dir = min(Path(table.path).iterdir())
    for step in range(9):
        *upsert_keys, delete_key = [
            (rng.choice([MONDAY, TUESDAY]), k) for k in rng.sample(range(5), 3)
        ]
        updates_df = frame(*((*key, step) for key in upsert_keys))
        table.upsert(updates_df, label=str(step), deletes=frame((*delete_key, None)))
        expected_state.update(dict.fromkeys(upsert_keys, step))
        expected_state.pop(delete_key, None)
        assert table.label() == str(step)

    expected_counts = {(*key, value): 1 for key, value in expected_state.items()}
    assert row_counts(VersionedTable.open(spark, table.path).read()) == expected_counts
    monday_df = table.look_up(frame((MONDAY, 0, 0)).select("day"))
    assert row_counts(monday_df) == {
        row: 1 for row in expected_counts if row[0] == MONDAY
    }
    assert base_version_dir.exists()
    assert len(list(Path(table.path).iterdir())) <= 7


def test_compacts_small_appends_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_VERSIONS", 3)
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(50_000))
    base_files = set(table.read().inputFiles())
    for _ in range(7):
        table.append(spark.range(1, numPartitions=1))
    current_files = set(table.read().inputFiles())
    assert table.read().count() == 50_007
    assert base_files < current_files and len(current_files - base_files) <= 2
