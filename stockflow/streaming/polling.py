"""Poll the provider and write its responses to the landing area for downstream streams.

These queries only fetch and store responses. A replayed batch simply appends its responses again,
and a slow provider never blocks the streams that write results.
"""

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from stockflow import filesystem
from stockflow.config import StreamConfig
from stockflow.feeds.messages import decode_valid_messages
from stockflow.plans.ingest.collect import ingest_responses
from stockflow.sinks.streams import for_each_batch
from stockflow.sources.fetch import Provider
from stockflow.sources.tables import filter_by_run_dates, parse_date, table_path
from stockflow.sources.ticker_lists import parse_list_entries, tracked_tickers
from stockflow.workspace import materialize


def start_news_requests(
    spark: SparkSession, config: StreamConfig, provider: Provider
) -> StreamingQuery:
    """Request news once for each distinct tracked ticker in each batch of messages."""
    name = config.session_stream(spark, "news_requests")
    table = "news_responses"
    tracked = materialize(tracked_tickers(config.lists(spark)))
    filesystem.ensure_folder(spark, table_path(config.data_dir, table))

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        run_date = col("msg_time").cast("date").alias("run_date")
        tickers = decode_valid_messages(messages).select(run_date, "ticker").distinct()
        requests = tickers.join(tracked, tickers.columns, "left_semi")
        ingest_responses(requests, table, provider, config.data_dir)

    messages = config.messages(spark, name)
    return for_each_batch(
        messages, process_batch, config.checkpoint_of(name), trigger=config.trigger()
    )


def start_intraday_requests(
    spark: SparkSession, config: StreamConfig, provider: Provider, run_date: date | str
) -> StreamingQuery:
    """Poll the tickers on each of ``run_date``'s lists, once per refresh interval."""
    name = f"intraday_requests/{parse_date(run_date)}"
    table = "intraday_responses"
    entries = materialize(
        parse_list_entries(filter_by_run_dates(config.lists(spark), [run_date]))
    )
    filesystem.ensure_folder(spark, table_path(config.data_dir, table))

    def process_batch(tick: DataFrame, batch_id: int) -> None:
        requests = entries.withColumn(
            "round_id", xxhash64("board_id", lit(time.time_ns()))
        )
        ingest_responses(requests, table, provider, config.data_dir)

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    trigger = config.trigger(config.refresh_interval)
    return for_each_batch(
        rate_stream, process_batch, config.checkpoint_of(name), trigger=trigger
    )
