"""Data quality reports for requests to the data provider."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    octet_length,
    struct,
    when,
)

from stockflow.feeds.responses import SUCCESS_RULES, request_failure_reason, status_200
from stockflow.functions.clock import floor_minutes
from stockflow.functions.text import lines_after_header
from stockflow.operators.columns import union_all, with_columns_computed_once
from stockflow.sources.tables import read_table
from stockflow.sources.ticker_lists import tracked_tickers

# JSON keys of the API notices that the provider returns with a success status instead of data.
API_NOTICE_KEYS = ('"Information"', '"Error Message"')

_FRESHNESS_COLUMNS = {
    "last_daily": "daily_responses",
    "last_intraday": "intraday_responses",
    "last_news": "news_responses",
}


def _is_api_notice() -> Column:
    return greatest(*(col("body").contains(key) for key in API_NOTICE_KEYS))


def fetch_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes, missing responses, error statuses and API notices per source and hour."""
    attempts = [
        read_table(spark, data_dir, source).select(
            lit(source).alias("source"),
            "fetched_at",
            "http_status",
            "body",
            rule().alias("ok"),
        )
        for source, rule in SUCCESS_RULES.items()
    ]
    is_success = col("ok")
    has_response = col("http_status").isNotNull()
    return (
        union_all(attempts)
        .groupBy("source", floor_minutes(col("fetched_at"), 60).alias("hour_start"))
        .agg(
            count("*").alias("requests"),
            count_if(is_success).alias("succeeded"),
            count_if(~has_response).alias("no_answer"),
            count_if(has_response & ~is_success).alias("bad_status"),
            count_if(is_success & _is_api_notice()).alias("notices"),
            F.sum(coalesce(octet_length("body"), lit(0))).alias("body_bytes"),
        )
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the morning requests to retry because their last attempt returned no data.

    Each row includes the failure reason and either a board or a ticker; the other column is null.
    """
    reason = coalesce(
        request_failure_reason(),
        when(coalesce("body", lit("")) == "", "empty").when(_is_api_notice(), "notice"),
    )
    attempts = [
        read_table(spark, data_dir, source).withColumn("source", lit(source))
        for source in ("ranking_pages", "movers_responses", "daily_responses")
    ]
    request_keys = ("source", "run_date", "board_id", "ticker")
    outcome = struct("fetched_at", "fetch_id", "http_status", reason.alias("reason"))
    return (
        with_columns_computed_once(union_all(attempts), outcome=outcome)
        .groupBy(*request_keys)
        .agg(count("*").alias("attempts"), F.max("outcome").alias("last"))
        .select(
            *request_keys,
            "attempts",
            "last.fetched_at",
            "last.http_status",
            "last.reason"
        )
        .withColumnRenamed("fetched_at", "last_fetched_at")
        .dropna(subset="reason")
    )


def intraday_round_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each polling round: overall success, first failure and number of data lines."""
    is_failed = ~status_200()
    failure_order = when(is_failed, struct("fetched_at", "fetch_id"))
    line_count = when(is_failed, 0).otherwise(
        array_size(lines_after_header(col("body")))
    )
    responses = read_table(spark, data_dir, "intraday_responses").withColumn(
        "lines", line_count
    )
    return responses.groupBy("round_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        count("*").alias("requests"),
        count_if(is_failed).alias("failures"),
        (count_if(is_failed) == 0).alias("all_ok"),
        min_by("ticker", failure_order).alias("first_failed_ticker"),
        F.sum("lines").alias("data_lines"),
    )


def tracked_ticker_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's last fetch time and the stale feed count per day and tracked ticker.

    Watch list entries and fetches are first aggregated to one row per ticker and day, so the
    running maximum's window stays small regardless of fetch frequency.
    """
    run_date = col("run_date")
    events = tracked_tickers(read_table(spark, data_dir, "watch_lists"))
    for column, source in _FRESHNESS_COLUMNS.items():
        responses = read_table(spark, data_dir, source).filter(SUCCESS_RULES[source]())
        ts = col("fetched_at")
        fetches = responses.select(
            "ticker", ts.cast("date").alias("run_date"), ts.alias(column)
        )
        events = events.unionByName(fetches, allowMissingColumns=True)

    ticker_window = Window.partitionBy("ticker").orderBy("run_date")
    stale = [
        (~col(c).cast("date").eqNullSafe(run_date)).cast("int")
        for c in _FRESHNESS_COLUMNS
    ]
    return (
        events.groupBy("run_date", "ticker")
        .agg(*(F.max(name).alias(name) for name in ["boards", *_FRESHNESS_COLUMNS]))
        .withColumns(
            {name: F.max(name).over(ticker_window) for name in _FRESHNESS_COLUMNS}
        )
        .filter(col("boards").isNotNull())
        .withColumn("stale_feeds", sum(stale))
    )
