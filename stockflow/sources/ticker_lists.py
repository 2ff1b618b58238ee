"""Read and parse ticker lists: one file per run, one ticker per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, posexplode, split

from stockflow.functions.text import split_lines, strip_blanks
from stockflow.operators.skew import coalesce_small_files
from stockflow.schemas import RUN_KEYS, RUN_FIELDS, TABLE_SCHEMAS
from stockflow.sources.folders import read_documents, read_files
from stockflow.sources.tables import RunDates, filter_by_run_dates

_SKIP_UNREADABLE_OPTIONS = {"ignoreCorruptFiles": "true", "ignoreMissingFiles": "true"}


def read_lists(
    spark: SparkSession,
    path: str,
    run_dates: RunDates = None,
    *,
    skip_unreadable: bool = False
) -> DataFrame:
    """Read ticker lists as ``board_id, run_date, body``, treating missing lists as empty.

    ``path`` is a table of lists if it ends in ``.parquet``. Otherwise it is a folder of text files
    partitioned as ``run_date=<date>/board_id=<board>/``, as written by the morning batch.
    """
    options = _SKIP_UNREADABLE_OPTIONS if skip_unreadable else {}
    if path.rstrip("/").endswith(".parquet"):
        lists = read_files(
            spark, path, "parquet", TABLE_SCHEMAS["watch_lists"], options
        )
        return filter_by_run_dates(lists, run_dates)
    return coalesce_small_files(
        read_documents(spark, path, RUN_FIELDS, run_dates, options)
    )


def parse_numbered_entries(lists: DataFrame) -> DataFrame:
    """Like :func:`parse_list_entries`, with each entry's 1-based line number as ``position``."""
    lines = lists.select(
        "*", posexplode(split("body", "\n")).alias("position", "ticker")
    )
    entries = lines.drop("body").withColumn("ticker", strip_blanks(col("ticker")))
    return entries.filter(col("ticker") != "").withColumn(
        "position", col("position") + 1
    )


def parse_list_entries(lists: DataFrame) -> DataFrame:
    """Return one row per non-blank line, trimmed, as ``ticker``. Duplicates are kept."""
    return parse_numbered_entries(lists).drop("position")


def parse_raw_entries(lists: DataFrame) -> DataFrame:
    """Return each non-empty line, untrimmed, as ``ticker`` with its line number as ``position``."""
    lines = lists.select(
        *RUN_KEYS, posexplode(split_lines(col("body"))).alias("position", "ticker")
    )
    return lines.filter(col("ticker") != "").withColumn("position", col("position") + 1)


def tracked_tickers(lists: DataFrame) -> DataFrame:
    """Count the ``boards`` that list each ``ticker`` on each ``run_date``."""
    entries = parse_list_entries(lists).distinct()
    return entries.groupBy("run_date", "ticker").agg(count("*").alias("boards"))
