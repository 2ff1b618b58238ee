"""Deduplicate minute bars across overlapping polls, keeping the latest version of each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stockflow.feeds.bars import latest_polled_bars
from stockflow.feeds.history import get_latest_bars, with_bar_date
from stockflow.feeds.responses import filter_successful_responses
from stockflow.schemas import TABLE_SCHEMAS
from stockflow.sinks.streams import process_available_input
from stockflow.sinks.table import VersionedTable, replace_if_newer, publish
from stockflow.sources.tables import read_table, stream_table
from stockflow.workspace import scratch_dir


def compact_minute_bars(store: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with each bar's latest version and its load count."""
    bars = get_latest_bars(
        store,
        "bar_time",
        F.max("loaded_at").alias("loaded_at"),
        F.min("loaded_at").alias("first_loaded_at"),
        count("*").alias("copies"),
    )
    return publish(bars, path)


def minute_bars_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all stored minute bars and return the new table."""
    stored_bars = read_table(spark, data_dir, "minute_bars")
    return compact_minute_bars(stored_bars, scratch_dir(spark, "compact"))


def minute_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of current minute bars, partitioned by ``bar_date``."""
    schema = f"{TABLE_SCHEMAS['minute_bars']}, bar_date date"
    return VersionedTable(
        spark, path, schema, ["bar_date", "ticker", "bar_time"], "bar_date"
    )


def upsert_polled_bars(table: VersionedTable, responses: DataFrame) -> None:
    """Upsert polled bars, replacing existing bars only if they were loaded before the poll.

    Only the dates covered by the polls are read and only changed bars are written, so the merge
    is idempotent.
    """
    polled_bars = latest_polled_bars(responses).withColumnRenamed(
        "fetched_at", "loaded_at"
    )
    table.merge(
        with_bar_date(polled_bars.drop("fetch_id")), replace_if_newer("loaded_at")
    )


def upsert_minute_bars(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Upsert landed polls into the table at ``path``, seeded from ``minute_bars`` if new.

    A checkpoint under ``path`` tracks the processed files so they aren't read again.
    """
    table = minute_table(spark, path)
    if not table.exists():
        stored_bars = read_table(spark, data_dir, "minute_bars")
        bars = get_latest_bars(
            stored_bars, "bar_time", F.max("loaded_at").alias("loaded_at")
        )
        table.replace(with_bar_date(bars))
    process_available_input(
        stream_table(spark, data_dir, "intraday_responses"),
        lambda df: upsert_polled_bars(
            table, filter_successful_responses(df, "intraday_responses")
        ),
        f"{path}/_checkpoint",
    )
    return table.read().drop("bar_date")


def minute_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed polls and return the minute bar table, one row per bar."""
    return upsert_minute_bars(spark, data_dir, scratch_dir(spark, "minutes"))
