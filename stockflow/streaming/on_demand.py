"""Fetch news on demand, with one request and response per message for a tracked ticker.

The news stream serves messages from the latest landed response, which needs far fewer requests.
Use this stream when consumers need exact lineage from each message to its response.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from stockflow.config import SESSION, StreamConfig
from stockflow.feeds.messages import decode_valid_messages
from stockflow.feeds.news import SENTIMENT_ROWS_SCHEMA
from stockflow.operators.skew import replicate_rows, salted_join
from stockflow.plans.ingest.collect import generate_unique_ids
from stockflow.schemas import RECORD_KEYS, RAW_SENTIMENT_SCHEMA
from stockflow.sinks.streams import for_each_batch, run_streams, write_batch_folder
from stockflow.sinks.table import VersionedTable
from stockflow.sources.fetch import REQUESTS_COLUMN, Provider, fetch_all
from stockflow.sources.folders import read_date_partitions
from stockflow.sources.recorded import make_time_based_replay_provider
from stockflow.sources.tables import read_table
from stockflow.sources.ticker_lists import tracked_tickers
from stockflow.streaming.news import read_answers
from stockflow.workspace import cached, materialize

log = logging.getLogger(__name__)

_STREAM_NAME = "requested_news"
_REQUEST_KEYS = (*RECORD_KEYS, "msg_time", "ticker")
_RECORD_FIELDS = "topic string, msg_partition int, msg_offset bigint"
_LINEAGE_FIELDS = f"{_RECORD_FIELDS}, fetch_id bigint"
_RESPONSE_SCHEMA = (
    f"{REQUESTS_COLUMN} array<struct<{_RECORD_FIELDS}, copies bigint>>, fetch_id bigint, outcome string, "
    f"problem string, rows {SENTIMENT_ROWS_SCHEMA}"
)


def _fetch_news(
    messages: DataFrame, tracked: DataFrame, provider: Provider
) -> DataFrame:
    """Fetch news for tracked tickers and return each response with its source messages.

    Redelivered duplicates of a message share one request.
    """
    requests = salted_join(messages, tracked, ["run_date", "ticker"], "left_semi")
    no_retry_provider = replace(provider, max_attempts=1)
    responses = fetch_all(
        requests, [*RECORD_KEYS, "copies"], no_retry_provider, bundled=True
    )
    with_ids = responses.withColumn(
        "fetch_id", coalesce("fetch_id", generate_unique_ids())
    )
    return read_answers(with_ids, REQUESTS_COLUMN, "fetch_id", "outcome")


def _build_sentiment_rows(responses: DataFrame) -> DataFrame:
    """Return each response's rows once per source message, replicating only after the shuffle."""
    rows = col("rows").cast(f"array<struct<{RAW_SENTIMENT_SCHEMA}>>")
    copy_count = explode(array_distinct(f"{REQUESTS_COLUMN}.copies")).alias("copies")
    matching_requests = F.filter(
        REQUESTS_COLUMN, lambda record: record["copies"] == col("copies")
    )
    non_empty = responses.filter(size("rows") > 0).select(
        "fetch_id", rows, REQUESTS_COLUMN, copy_count
    )
    return (
        replicate_rows(
            non_empty.withColumn(REQUESTS_COLUMN, matching_requests),
            "copies",
            [REQUESTS_COLUMN],
        )
        .select("fetch_id", "rows", inline(REQUESTS_COLUMN))
        .select(*RECORD_KEYS, "fetch_id", inline("rows"))
    )


def start_news_on_demand(
    spark: SparkSession, config: StreamConfig, provider: Provider
) -> StreamingQuery:
    """Start requesting news and appending its sentiment rows to ``<output>/requested_news``.

    A batch's responses are committed to ``<output>/news_answers`` before its rows are written, so
    a replayed batch writes the same rows without refetching. Each response lists its ``requests``.
    Failed or malformed responses are recorded there and logged without stopping the stream.
    """
    if config.output_mode == "complete":
        raise ValueError(
            "news on demand only adds rows; use output mode update or append"
        )
    name = config.session_stream(spark, _STREAM_NAME)
    tracked = materialize(tracked_tickers(config.lists(spark)))

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        path = (
            f"{config.output}/{config.in_session('news_answers')}/batch_id={batch_id}"
        )
        table = VersionedTable(spark, path, _RESPONSE_SCHEMA)
        if not table.exists():
            run_date = col("msg_time").cast("date").alias("run_date")
            grouped = decode_valid_messages(messages).groupBy(*_REQUEST_KEYS, run_date)
            with cached(grouped.agg(count("*").alias("copies"))) as records:
                table.replace(_fetch_news(records, tracked, provider))
        responses = table.read()
        rows = _build_sentiment_rows(responses)
        output = f"{config.output}/{name}"
        write_batch_folder(
            rows, batch_id, output, config.format, config.compressed_options
        )
        if (
            error_count := responses.dropna(subset="problem")
            .select(explode(REQUESTS_COLUMN))
            .count()
        ):
            log.warning(
                "%d requests met a failed or malformed answer; see %s",
                error_count,
                path,
            )

    messages = config.messages(spark, name)
    checkpoint = config.checkpoint_of(name)
    return for_each_batch(
        messages, process_batch, checkpoint, config.output_mode, config.trigger()
    )


def read_requested_news(spark: SparkSession, config: StreamConfig) -> DataFrame:
    """Read the sentiment rows written so far, with their message and response lineage columns."""
    schema = f"{_LINEAGE_FIELDS}, {RAW_SENTIMENT_SCHEMA}"
    read_args = (
        f"{config.output}/{_STREAM_NAME}",
        config.format,
        schema,
        config.run_dates,
    )
    return read_date_partitions(
        spark, *read_args, date_column=SESSION, options=config.format_options
    )


def news_on_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages against the recorded news responses and return the rows written."""
    config = StreamConfig.replay(spark, data_dir)
    provider = make_time_based_replay_provider(
        read_table(spark, data_dir, "news_responses"), ["ticker"], "msg_time"
    )
    run_streams(lambda: start_news_on_demand(spark, config, provider))
    return read_requested_news(spark, config)
