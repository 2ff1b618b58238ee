"""Helpers for the HTTP response landing tables, which have one row per request attempt."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from stockflow.operators.latest import latest_per_key
from stockflow.operators.skew import ensure_min_parallelism
from stockflow.sources.tables import read_table


def no_error_status() -> Column:
    """Return the success condition for morning feeds: HTTP status below 400. Never null."""
    return coalesce(col("http_status") < 400, lit(False))


def status_200() -> Column:
    """Return the success condition for live feeds: HTTP status exactly 200. Never null."""
    return col("http_status").eqNullSafe(200)


SUCCESS_RULES = {
    "ranking_pages": no_error_status,
    "daily_responses": no_error_status,
    "movers_responses": no_error_status,
    "intraday_responses": status_200,
    "news_responses": status_200,
}


def request_failure_reason() -> Column:
    """Return ``no_answer`` or ``bad_status`` for a failed morning request, otherwise null."""
    return when(col("http_status").isNull(), "no_answer").when(
        ~no_error_status(), "bad_status"
    )


def filter_successful_responses(responses: DataFrame, table: str) -> DataFrame:
    """Filter responses by the table's success rule and ensure enough partitions for parsing."""
    return ensure_min_parallelism(responses.filter(SUCCESS_RULES[table]()), "fetch_id")


def read_successful(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landing table and apply :func:`filter_successful_responses`."""
    return filter_successful_responses(read_table(spark, data_dir, table), table)


def get_latest_responses(
    responses: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return the latest attempt per request by ``fetched_at``, breaking ties on ``fetch_id``."""
    return latest_per_key(responses, request_keys, "fetched_at", "fetch_id")
