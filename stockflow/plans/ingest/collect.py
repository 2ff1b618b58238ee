"""Ingestion of provider responses into the response tables in the landing zone."""

import time
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from stockflow.feeds.rankings import listed_tickers, scrape_lists
from stockflow.schemas import RUN_KEYS, TABLE_SCHEMAS
from stockflow.sinks.files import write_batch
from stockflow.sources.fetch import Provider, fetch_all
from stockflow.sources.tables import (
    filter_by_run_dates,
    parse_date,
    read_table,
    table_path,
)
from stockflow.workspace import run_concurrently

_RESPONSE_COLUMNS = ("fetch_id", "fetched_at", "http_status", "body")


def generate_unique_ids() -> Column:
    """Generate IDs that are unique across ingestion runs without reading existing data.

    IDs start at the current time in nanoseconds and increase by 2 ** 16 per row within a task.
    Every request takes longer than 2 ** 16 nanoseconds, so the IDs never overtake the clock.
    """
    row_in_task = monotonically_increasing_id() % 2**33
    return time.time_ns() + row_in_task * 2**16 + spark_partition_id()


def fetch_responses(requests: DataFrame, table: str, provider: Provider) -> DataFrame:
    """Fetch each distinct request and return its last attempt, even if it failed.

    The result has the schema of ``table``. ``requests`` must contain that table's request key
    columns, such as ``ticker``.
    """
    columns = StructType.fromDDL(TABLE_SCHEMAS[table]).names
    keys = [name for name in columns if name not in _RESPONSE_COLUMNS]
    outcomes = fetch_all(requests.select(*keys).distinct(), keys, provider)
    known_outcomes = outcomes.filter(col("outcome") != "unknown")
    return known_outcomes.withColumn("fetch_id", generate_unique_ids()).select(*columns)


def ingest_responses(
    requests: DataFrame, table: str, provider: Provider, data_dir: str
) -> None:
    """Append the result of :func:`fetch_responses` to ``table``."""
    responses = fetch_responses(requests, table, provider)
    write_batch(responses, table_path(data_dir, table), "parquet")


def ingest_morning_inputs(
    boards: DataFrame,
    run_date: date | str,
    providers: Mapping[str, Provider],
    data_dir: str,
) -> None:
    """Ingest the morning batch inputs: each board's ranking page, movers and ticker prices.

    ``providers`` is keyed by response table. A ticker on many boards is requested only once.
    """
    spark = boards.sparkSession
    runs = boards.select(
        col("board_id").cast("bigint"), lit(parse_date(run_date))
    ).toDF(*RUN_KEYS)

    def ingest(requests: DataFrame, table: str) -> None:
        ingest_responses(requests, table, providers[table], data_dir)

    def ingest_pages_and_prices() -> None:
        ingest(runs, "ranking_pages")
        pages = filter_by_run_dates(
            read_table(spark, data_dir, "ranking_pages"), [run_date]
        )
        lists = scrape_lists(pages.join(runs, list(RUN_KEYS), "left_semi"))
        ingest(listed_tickers(lists), "daily_responses")

    run_concurrently(
        spark, ingest_pages_and_prices, lambda: ingest(runs, "movers_responses")
    )
