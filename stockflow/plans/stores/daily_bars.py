"""Upsert each morning's overlapping downloads into the daily bar history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_first, col, lag, lit, struct, trunc

from stockflow.feeds.bars import downloaded_bars
from stockflow.feeds.history import daily_bars
from stockflow.feeds.responses import get_latest_responses, no_error_status
from stockflow.schemas import BAR_FIELDS, BAR_VALUE_COLUMNS
from stockflow.sinks.table import VersionedTable
from stockflow.sources.tables import (
    distinct_dates,
    filter_by_run_dates,
    parse_date,
    read_table,
)
from stockflow.workspace import materialize, scratch_dir

_BAR_KEYS = ("ticker", "bar_date")


def daily_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the daily bar table, partitioned by ``month``. Commits are labelled by run date."""
    schema = f"ticker string, bar_date date, {BAR_FIELDS}, changed_on date, month date"
    return VersionedTable(spark, path, schema, ["month", *_BAR_KEYS], "month")


def _with_month(bars: DataFrame) -> DataFrame:
    return bars.withColumn("month", trunc("bar_date", "month"))


def merge_downloads(table: VersionedTable, responses: DataFrame) -> list[date]:
    """Upsert downloads after the last applied run date, in order, and return the dates applied.

    Changes for all pending dates are computed together, reading only the stored bars that match
    an incoming key. Each date is then committed separately, so an interrupted merge resumes from
    the first uncommitted date.
    """
    responses = responses.filter(no_error_status())
    if last_applied := table.label():
        responses = responses.filter(col("run_date") > parse_date(last_applied))
    pending_dates = distinct_dates(responses, "run_date")
    if pending_dates:
        changes = materialize(
            _get_changed_bars(table, filter_by_run_dates(responses, pending_dates)),
            "changed_on",
        )
        for run_date in pending_dates:
            table.upsert(
                changes.filter(col("changed_on") == run_date), label=str(run_date)
            )
    return pending_dates


def _get_changed_bars(table: VersionedTable, responses: DataFrame) -> DataFrame:
    """Return the downloaded bars that are new or differ from their previous version."""
    downloads = get_latest_responses(responses, ["run_date", "ticker"])
    incoming = downloaded_bars(
        downloads.selectExpr("ticker", "run_date AS changed_on", "body")
    )
    incoming = materialize(_with_month(incoming))
    existing = table.look_up(incoming.select(*table.keys))
    # The existing version sorts first: its changed_on is null or precedes every pending date.
    window = Window.partitionBy(*_BAR_KEYS).orderBy(
        asc_nulls_first("changed_on"), "line_no"
    )
    is_duplicate_in_response = lag("changed_on").over(window) == col("changed_on")
    values = struct(*BAR_VALUE_COLUMNS)
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .withColumn("repeats", is_duplicate_in_response.eqNullSafe(True))
        .filter(~col("repeats"))
        .withColumn("differs", ~values.eqNullSafe(lag(values).over(window)))
        .filter(col("differs") & col("line_no").isNotNull())
        .select(*existing.columns)
    )


def upsert_daily_bars(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Upsert landed downloads into the table at ``path``, seeded from ``daily_bars`` if new."""
    table = daily_table(spark, path)
    if not table.exists():
        null_date = lit(None).cast("date")
        table.replace(
            _with_month(daily_bars(spark, data_dir)).withColumn("changed_on", null_date)
        )
    merge_downloads(table, read_table(spark, data_dir, "daily_responses"))
    return table.read().drop("month")


def daily_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all downloads and return the daily bars with the run date that last changed each."""
    return upsert_daily_bars(spark, data_dir, scratch_dir(spark, "history"))
