"""Export the stored tables as files for downstream consumers."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockflow.formats import BUILT_IN_FORMATS, csv_options
from stockflow.operators.columns import union_all
from stockflow.schemas import TABLE_SCHEMAS, RAW_SENTIMENT_SCHEMA
from stockflow.sinks.files import overwrite_partitions, write_batch
from stockflow.sources.folders import read_date_partitions, read_files
from stockflow.sources.tables import parse_date, read_table
from stockflow.workspace import run_concurrently, scratch_dir

PIPE_DIALECT = {
    "csv.header": "true",
    "csv.sep": "|",
    "csv.nullValue": "NA",
    "csv.dateFormat": "dd/MM/yyyy",
    "csv.compression": "gzip",
    "csv.quote": "",
}


def bars_export_formats(
    spark: SparkSession, data_dir: str, increment_from: date | str = "2024-01-01"
) -> DataFrame:
    """Export the daily bars in every built-in format, then read back and union the exports.

    Each export is two appends: the backfill, then the rows loaded on or after ``increment_from``.
    """
    bars = read_table(spark, data_dir, "daily_bars")
    is_backfill = col("loaded_at") < lit(parse_date(increment_from)).cast(
        "timestamp_ntz"
    )
    output_dir = scratch_dir(spark, "export")

    def export_and_read(fmt: str) -> DataFrame:
        path = f"{output_dir}/{fmt}"
        write_batch(bars.filter(is_backfill), path, fmt, mode="append")
        write_batch(bars.filter(~is_backfill), path, fmt, mode="append")
        exported = read_files(spark, path, fmt, TABLE_SCHEMAS["daily_bars"])
        return exported.select(lit(fmt).alias("output_format"), "*")

    exports = run_concurrently(
        spark, *(partial(export_and_read, fmt) for fmt in BUILT_IN_FORMATS)
    )
    return union_all(exports)


def export_sentiment_csv(
    sentiment: DataFrame, path: str, params: Mapping[str, object]
) -> None:
    """Write sentiment rows as CSV in the dialect set by the ``csv.<setting>`` job parameters."""
    rows = sentiment.select("ticker", col("news_date").alias("timestamp"), "sentiment")
    write_batch(rows, path, "csv", mode="errorifexists", options=csv_options(params))


def csv_options_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sentiment table as pipe-delimited CSV and read it back as raw strings."""
    path = scratch_dir(spark, "dialect")
    export_sentiment_csv(
        read_table(spark, data_dir, "news_sentiment"), path, PIPE_DIALECT
    )
    return read_files(
        spark, path, "csv", RAW_SENTIMENT_SCHEMA, {"sep": PIPE_DIALECT["csv.sep"]}
    )


def write_by_load_date(store: DataFrame, path: str) -> None:
    """Write ``store`` partitioned by ``ingest_date``, the date of ``loaded_at``.

    Tables are appended in load order, so an input split covers few dates and no shuffle is needed.
    """
    with_ingest_date = store.withColumn("ingest_date", col("loaded_at").cast("date"))
    overwrite_partitions(with_ingest_date, path, ["ingest_date"])


def read_minute_loads(
    spark: SparkSession, path: str, ingest_date: date | str
) -> DataFrame:
    """Read the minute bars loaded on ``ingest_date`` without accessing other partitions."""
    schema = f"ingest_date date, {TABLE_SCHEMAS['minute_bars']}"
    return read_date_partitions(
        spark, path, "parquet", schema, [ingest_date], date_column="ingest_date"
    )


def dated_folder_read(
    spark: SparkSession, data_dir: str, ingest_date: date | str = "2024-02-29"
) -> DataFrame:
    """Write all minute bars partitioned by load date and read one partition back."""
    path = scratch_dir(spark, "dated")
    write_by_load_date(read_table(spark, data_dir, "minute_bars"), path)
    return read_minute_loads(spark, path, ingest_date)
