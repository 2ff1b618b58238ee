"""Collect prices in one application: download each list's daily bars, then poll its minute bars.

A *task* is one daily download or one intraday poll of a list. It writes all of its bars or none.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit, min_by

from stockflow.config import SESSION_SECONDS
from stockflow.feeds.bars import data_lines, has_all_cells, text_cells
from stockflow.feeds.responses import no_error_status, status_200
from stockflow.operators.skew import salted_join, ensure_min_parallelism
from stockflow.plans.ingest.collect import ingest_responses, fetch_responses
from stockflow.plans.ingest.daily_bars import ingest_daily_bars
from stockflow.schemas import RUN_KEYS, RUN_FIELDS, TABLE_SCHEMAS
from stockflow.sinks.files import overwrite_partitions, write_batch
from stockflow.sinks.streams import for_each_batch, run_streams
from stockflow.sinks.table import VersionedTable
from stockflow.sources.fetch import Provider
from stockflow.sources.folders import read_files
from stockflow.sources.recorded import make_sequential_replay_provider
from stockflow.sources.tables import (
    RunDates,
    filter_by_run_dates,
    parse_date,
    read_table,
    stream_files,
    table_path,
)
from stockflow.sources.ticker_lists import (
    parse_numbered_entries,
    read_lists,
    parse_raw_entries,
)
from stockflow.workspace import materialize, scratch_dir

_DOWNLOAD_KEYS = ["run_date", "ticker"]
_TASK_KEYS = [*RUN_KEYS, "round_id"]
_TASK_FIELDS = f"{RUN_FIELDS}, round_id bigint"
_TASK_REPORT_SCHEMA = f"{_TASK_FIELDS}, failed_ticker string, rows_written bigint"
_PARTITION_COLUMNS = ["run_date", "batch_id"]


def _get_first_failures(failed_entries: DataFrame, task: list[str]) -> DataFrame:
    return failed_entries.groupBy(*task).agg(
        min_by("ticker", "position").alias("failed_ticker")
    )


def _collect_daily(
    lists: DataFrame,
    lists_path: str,
    provider: Provider,
    output_dir: str,
    run_dates: RunDates,
) -> DataFrame:
    """Fetch missing daily responses, write each run's CSV and return one report row per run."""
    spark = lists.sparkSession
    landing_dir = f"{output_dir}/landing"

    def read_responses() -> DataFrame:
        path = table_path(landing_dir, "daily_responses")
        return filter_by_run_dates(
            read_files(spark, path, "parquet", TABLE_SCHEMAS["daily_responses"]),
            run_dates,
        )

    entries = parse_raw_entries(lists)
    missing = (
        entries.select(*_DOWNLOAD_KEYS)
        .distinct()
        .join(read_responses(), _DOWNLOAD_KEYS, "left_anti")
    )
    ingest_responses(missing, "daily_responses", provider, landing_dir)
    runs = ingest_daily_bars(spark, landing_dir, lists_path, output_dir, run_dates)
    failed = salted_join(
        entries,
        read_responses().filter(~no_error_status()),
        _DOWNLOAD_KEYS,
        "left_semi",
    )
    reports = runs.join(
        _get_first_failures(failed, list(RUN_KEYS)), list(RUN_KEYS), "left"
    )
    return reports.select(*RUN_KEYS, lit(0), "failed_ticker", coalesce("rows", lit(0)))


def _poll_intraday(
    tasks: DataFrame,
    lists: DataFrame,
    provider: Provider,
    response_table: VersionedTable,
) -> tuple[DataFrame, DataFrame]:
    """Return the bars and reports for ``tasks``, skipping the fetch if ``response_table`` exists."""
    entries = parse_numbered_entries(salted_join(tasks, lists, RUN_KEYS))
    if not response_table.exists():
        response_table.replace(fetch_responses(entries, "intraday_responses", provider))
    responses = salted_join(
        entries,
        ensure_min_parallelism(response_table.read(), "fetch_id"),
        [*_TASK_KEYS, "ticker"],
    )
    failures = _get_first_failures(responses.filter(~status_200()), _TASK_KEYS)
    lines = data_lines(responses.join(failures, _TASK_KEYS, "left_anti")).filter(
        has_all_cells()
    )
    counts = lines.groupBy(*_TASK_KEYS).agg(count("*").alias("rows_written"))
    reports = tasks.join(failures, _TASK_KEYS, "left").join(counts, _TASK_KEYS, "left")
    bars = lines.select("round_id", "run_date", "ticker", *text_cells())
    return bars, reports.fillna(0, "rows_written")


def collect_prices(
    spark: SparkSession,
    daily: Provider,
    intraday: Provider,
    lists_path: str,
    output_dir: str,
    run_date: date | str | None = None,
    *,
    schedule: str | None = None,
    retry_wait: float = Provider.wait_seconds,
    poll_interval: str = "1 minute",
    timeout: float = SESSION_SECONDS,
) -> DataFrame:
    """Fetch and write prices for the listed tickers, and return one report row per task.

    The lists for ``run_date`` are polled once per ``poll_interval`` until ``timeout``.
    Alternatively, ``schedule`` can point to Parquet files of polls (board, run date and round) to
    process immediately. Only daily requests are retried, after ``retry_wait`` seconds. A task with
    a ``failed_ticker`` writes no rows and does not affect other tasks. Any other failure is raised;
    rerunning the job with the same ``output_dir`` resumes it without repeating completed work.
    """
    if (run_date is None) == (schedule is None):
        raise ValueError("give either a run date to poll or a schedule of polls")
    run_dates = None if schedule else [parse_date(run_date)]
    state_dir = f"{output_dir}/price_polls/{run_date or 'scheduled'}"
    lists = materialize(read_lists(spark, lists_path, run_dates))
    daily, intraday = replace(daily, wait_seconds=retry_wait), replace(
        intraday, max_attempts=1
    )
    daily_reports = _collect_daily(lists, lists_path, daily, output_dir, run_dates)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).cast("bigint")
        tasks = (
            batch
            if schedule
            else lists.select(*RUN_KEYS, (batch_id_col + 1).alias("round_id"))
        )
        response_table = VersionedTable(
            spark,
            f"{state_dir}/answers/{batch_id}",
            TABLE_SCHEMAS["intraday_responses"],
        )
        results = _poll_intraday(tasks, lists, intraday, response_table)
        bars, reports = (df.withColumn("batch_id", batch_id_col) for df in results)
        overwrite_partitions(
            bars, f"{output_dir}/polled_bars", _PARTITION_COLUMNS, "csv"
        )
        overwrite_partitions(reports, f"{state_dir}/accounts", _PARTITION_COLUMNS)

    if schedule:
        stream = stream_files(spark, schedule, _TASK_FIELDS)
        trigger = {"availableNow": True}
    else:
        stream = spark.readStream.format("rate").load()
        trigger = {"processingTime": poll_interval}
    start = partial(
        for_each_batch,
        stream,
        process_batch,
        f"{state_dir}/checkpoint",
        trigger=trigger,
    )
    run_streams(start, timeout=timeout)
    poll_reports = read_files(
        spark, f"{state_dir}/accounts", "parquet", _TASK_REPORT_SCHEMA
    )
    poll_reports = poll_reports.select(lit("intraday").alias("feed"), "*")
    return poll_reports.union(daily_reports.select(lit("daily"), "*"))


def price_collection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect every watch list's prices from the recorded responses and return the task reports."""
    output_dir = scratch_dir(spark, "prices")
    polls = read_table(spark, data_dir, "intraday_responses")
    write_batch(
        polls.select(*_TASK_KEYS).distinct(), f"{output_dir}/schedule", "parquet"
    )
    return collect_prices(
        spark,
        make_sequential_replay_provider(
            read_table(spark, data_dir, "daily_responses"), _DOWNLOAD_KEYS
        ),
        make_sequential_replay_provider(polls, [*_TASK_KEYS, "ticker"], max_attempts=1),
        table_path(data_dir, "watch_lists"),
        output_dir,
        schedule=f"{output_dir}/schedule",
        retry_wait=0,
    )
