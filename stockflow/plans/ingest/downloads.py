"""Per-ticker CSV downloads stored as files and identified only by their partition path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockflow.feeds.bars import data_lines, has_all_cells, text_cells
from stockflow.feeds.responses import get_latest_responses, no_error_status
from stockflow.sinks.documents import write_documents
from stockflow.sources.folders import read_documents
from stockflow.sources.tables import RunDates, read_table
from stockflow.workspace import scratch_dir

_PARTITION_COLUMNS = ("run_date", "ticker")


def write_downloads(responses: DataFrame, path: str) -> None:
    """Write each request's latest body, if successful, to ``run_date=<date>/ticker=<ticker>``."""
    latest = get_latest_responses(
        responses.filter(col("ticker") != ""), _PARTITION_COLUMNS
    )
    succeeded = latest.filter(no_error_status() & col("body").isNotNull())
    write_documents(succeeded, path, _PARTITION_COLUMNS, "csv")


def load_downloads(
    spark: SparkSession, path: str, run_dates: RunDates = None
) -> DataFrame:
    """Load six-field CSV rows as strings, by position. Return no rows if ``path`` is missing."""
    lines = data_lines(
        read_documents(spark, path, "run_date date, ticker string", run_dates)
    )
    return lines.filter(has_all_cells()).select(*_PARTITION_COLUMNS, *text_cells())


def landed_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all daily downloads to files and load them back as one table."""
    path = scratch_dir(spark, "downloads")
    write_downloads(read_table(spark, data_dir, "daily_responses"), path)
    return load_downloads(spark, path)
