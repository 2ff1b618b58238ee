"""Tests for reading and writing files."""

import gzip
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from stockflow.formats import FORMATS, csv_options
from stockflow.plans.ingest.downloads import landed_files_load, load_downloads
from stockflow.sinks.files import write_batch
from stockflow.sources.folders import read_files
from stockflow.sources.tables import read_table
from stockflow.sources.ticker_lists import read_lists
from stockflow.workspace import run_concurrently, materialize, shared_dir
from tests.tables import MONDAY, timestamp_at, write_input_tables, price_csv, row_counts


@pytest.mark.parametrize("fmt", FORMATS)
def test_round_trip_preserves_all_values(spark, tmp_path, fmt):
    schema = "text string, price decimal(18,4), time timestamp_ntz"
    texts = [
        None,
        "",
        " 007 ",
        '"',
        '""',
        "a,b",
        "a\r\nb\rc\n",
        "end\r",
        "\\",
        "#x",
        "📈",
        "null",
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [(text, Decimal("99999999999999.9999"), timestamp) for text in texts]
    df = spark.createDataFrame([*rows, (None, None, None)], schema)
    try:
        write_batch(df, str(tmp_path), fmt)
    except AnalysisException:
        if fmt != "avro":
            raise
        pytest.skip("the spark-avro package is not installed")
    first_batch_files = set(tmp_path.glob("part-*"))
    write_batch(df, str(tmp_path), fmt)
    assert first_batch_files < set(tmp_path.glob("part-*"))
    assert row_counts(read_files(spark, str(tmp_path), fmt, schema)) == row_counts(
        df.union(df)
    )


def test_rejects_unknown_format_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown format"):
        write_batch(spark.range(1), str(tmp_path / "out"), "orc")
    assert not list(tmp_path.iterdir())


def test_ignores_empty_and_unrelated_csv_parameters():
    params = {
        "csv.sep": ";",
        "csv.quote": "",
        "csv.path": "/",
        "sep": "|",
        "csv.header": False,
    }
    assert csv_options(params) == {"sep": ";", "header": "False"}


def test_tickers_round_trip_through_file_paths(spark, tmp_path):
    tickers = [
        "..",
        "~a",
        " a+b ",
        "%2F",
        "a:b*{c}",
        "x\ny",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    tickers.append("市場" * 60)
    responses = [
        (n, MONDAY, t, timestamp_at(MONDAY), 200, price_csv(1))
        for n, t in enumerate(tickers)
    ]
    loaded_df = landed_files_load(
        spark, write_input_tables(tmp_path, daily_responses=responses)
    )
    assert row_counts(loaded_df, "run_date", "ticker") == {
        (MONDAY, ticker): 1 for ticker in tickers
    }


def test_missing_directories_and_unreadable_lists_return_no_rows(spark, tmp_path):
    assert load_downloads(spark, str(tmp_path / "missing")).collect() == []
    assert read_lists(spark, str(tmp_path / "missing")).collect() == []
    corrupt_file = tmp_path / "lists.parquet"
    corrupt_file.write_text("made up for the test: this is not Parquet")
    assert read_lists(spark, str(corrupt_file), skip_unreadable=True).collect() == []


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_dir(spark).removeprefix("file:") in file for file in files
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_dir(session) == "hdfs:///shared"


def test_failed_step_does_not_cancel_concurrent_step(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
