"""Orchestrate a trading day: the morning batch, then a streaming session on its ticker lists."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from stockflow.config import StreamConfig
from stockflow.operators.columns import union_all
from stockflow.plans.ingest.collect import ingest_morning_inputs
from stockflow.plans.ingest.morning import run_morning_batch
from stockflow.plans.ingest.ticker_lists import lists_path
from stockflow.sinks.files import overwrite_partitions
from stockflow.sources.folders import read_date_partitions
from stockflow.sources.tables import RunDates, distinct_dates, parse_date, read_table
from stockflow.streaming.intraday import read_intraday
from stockflow.streaming.news import read_lookups
from stockflow.streaming.session import Providers, run_session
from stockflow.workspace import materialize

_REPORT_SCHEMA = (
    "run_date date, stage string, inputs bigint, accepted bigint, rows_written bigint"
)


def run_trading_day(
    spark: SparkSession,
    config: StreamConfig,
    run_dates: RunDates = None,
    providers: Providers = None,
    boards: DataFrame | None = None,
) -> DataFrame:
    """Scrape ticker lists, ingest daily bars and movers, then run the streams on the new lists.

    Returns one row per run date and ``stage`` with counts of ``inputs`` (runs, messages or
    responses), ``accepted`` inputs and ``rows_written``. An interrupted day can be rerun, and
    dates can run in any order. If ``boards`` is given, the morning responses are first fetched
    from ``providers``, which are keyed by response table and also used by the streaming session.
    """
    run_dates = config.run_dates if run_dates is None else run_dates
    if boards is not None:
        if run_dates is None or not providers:
            raise ValueError("collecting needs run dates and providers")
        for run_date in run_dates:
            ingest_morning_inputs(boards, run_date, providers, config.data_dir)
    task_results = run_morning_batch(spark, config.data_dir, config.output, run_dates)
    config = replace(
        config, ticker_lists=lists_path(config.output), run_dates=run_dates
    )
    feed_counts = run_session(spark, config, providers)

    lookups = read_lookups(spark, config)
    bars = read_intraday(spark, config)
    zero, one = lit(0), lit(1)
    succeeded = col("failure").isNull().cast("int")
    metric_cols = ("inputs", "accepted", "rows_written")
    metrics = (
        task_results.select("run_date", "task", one, succeeded, coalesce("rows", zero))
        .toDF("run_date", "stage", *metric_cols)
        .union(
            feed_counts.select("run_date", "feed", "rows_read", "rows_accepted", zero)
        )
        .union(lookups.select("run_date", lit("news"), zero, zero, "rows_written"))
        .union(bars.select("run_date", lit("intraday"), zero, zero, one))
    )
    # Add zero-count rows so that dates with no input still appear in the report.
    date_col = explode(lit(list(map(parse_date, run_dates or ()))).cast("array<date>"))
    metrics = metrics.union(
        spark.range(1).select(date_col, lit("ticker_lists"), zero, zero, zero)
    )
    report = metrics.groupBy("run_date", "stage").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    overwrite_partitions(report, f"{config.output}/reports/days", ["run_date"])
    return read_day_reports(spark, config.output, run_dates)


def read_day_reports(
    spark: SparkSession, output_dir: str, run_dates: RunDates = None
) -> DataFrame:
    """Read the latest :func:`run_trading_day` report for each run date."""
    return read_date_partitions(
        spark, f"{output_dir}/reports/days", "parquet", _REPORT_SCHEMA, run_dates
    )


def trading_day_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every landed date end to end and return per-stage metrics."""
    return run_trading_day(
        spark, StreamConfig.replay(spark, data_dir, format="parquet")
    )


def trading_day_backfill(
    spark: SparkSession, data_dir: str, initial_date: date | str = "2024-03-06"
) -> DataFrame:
    """Run ``initial_date``, then backfill every date with a ranking page into the same directories.

    Returns ticker list entry, accepted message and accepted poll counts per date after each pass.
    """
    config = StreamConfig.replay(spark, data_dir, format="parquet")
    snapshots = []

    def sum_stage_metric(stage: str, metric_col: str) -> Column:
        return F.sum(when(col("stage") == stage, col(metric_col)).otherwise(0))

    all_dates = distinct_dates(read_table(spark, data_dir, "ranking_pages"), "run_date")
    for pass_no, run_dates in enumerate(([initial_date], all_dates), start=1):
        if run_dates:
            run_trading_day(spark, config, run_dates)
        reports = read_day_reports(spark, config.output).withColumn(
            "pass_no", lit(pass_no)
        )
        daily_totals = reports.groupBy("pass_no", "run_date").agg(
            sum_stage_metric("ticker_lists", "rows_written").alias("tickers"),
            sum_stage_metric("news", "accepted").alias("messages"),
            sum_stage_metric("intraday", "accepted").alias("polls"),
        )
        snapshots.append(materialize(daily_totals))
    return union_all(snapshots)
