"""Stream news sentiment, appending a tracked ticker's current sentiment for each of its messages.

Landed responses are a second input to the same query. Each batch first merges new responses into
a table of the latest news per ticker, so a payload is parsed once regardless of how many messages
use it, and no batch rescans the landing area. Messages that arrive before any response for their
ticker stay pending, as a count carried forward from one batch's lookups to the next.

The query itself carries only response keys and file paths. A payload is read only if it is the
latest for its ticker and has not already been parsed by another date's session.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from stockflow import filesystem
from stockflow.config import SESSION, StreamConfig
from stockflow.feeds import news
from stockflow.feeds.messages import decode_tickers
from stockflow.feeds.responses import get_latest_responses
from stockflow.operators.columns import union_all, with_columns_computed_once
from stockflow.operators.skew import replicate_rows
from stockflow.plans.ingest.collect import fetch_responses
from stockflow.schemas import RAW_SENTIMENT_SCHEMA
from stockflow.sinks.files import write_batch
from stockflow.sinks.streams import (
    start_multi_stream_query,
    run_streams,
    write_batch_folder,
)
from stockflow.sinks.table import VersionedTable, replace_if_newer
from stockflow.sources.fetch import Provider
from stockflow.sources.folders import read_date_partitions, read_files
from stockflow.sources.tables import (
    RunDates,
    filter_by_run_dates,
    read_table_files,
    stream_table,
    table_path,
)
from stockflow.sources.ticker_lists import tracked_tickers
from stockflow.workspace import cached, materialize

log = logging.getLogger(__name__)

_STREAM_NAME = "news"
_RESPONSES_TABLE = "news_responses"
_RESPONSE_KEYS = ["ticker", "fetched_at", "fetch_id"]
_LATEST_NEWS_SCHEMA = (
    "ticker string, fetched_at timestamp_ntz, fetch_id bigint, problem string, "
    f"rows {news.SENTIMENT_ROWS_SCHEMA}"
)
_LOOKUP_SCHEMA = (
    "run_date date, ticker string, messages bigint, tracked boolean, fetch_id bigint, "
    "problem string, rows_written bigint, served bigint, waiting bigint"
)


def read_answers(responses: DataFrame, *kept: str) -> DataFrame:
    """Parse each response into its ``kept`` columns, any ``problem`` and its sentiment ``rows``."""
    parsed = with_columns_computed_once(responses, feed=news.feed("time_published"))
    extracted = with_columns_computed_once(
        parsed, walk=news.extract_rows_until_invalid(col("feed"))
    )
    error_reason = news.response_error_reason(col("feed"))
    return extracted.select(
        *kept,
        coalesce(error_reason, when(col("walk.cut_short"), "cut_short")).alias(
            "problem"
        ),
        when(error_reason.isNull(), col("walk.rows")).alias("rows"),
    )


def latest_news(responses: DataFrame) -> DataFrame:
    """Return the latest response for each ticker, parsed by :func:`read_answers`."""
    return read_answers(get_latest_responses(responses, ["ticker"]), *_RESPONSE_KEYS)


def _read_previous_session_news(
    spark: SparkSession, config: StreamConfig
) -> DataFrame | None:
    """Read the most recent existing latest-news table, if any, to bootstrap a new session."""
    root = f"{config.output}/latest_news"
    for day in reversed(filesystem.list_partition_values(spark, root, SESSION)):
        table = VersionedTable(
            spark, f"{root}/{SESSION}={day}", _LATEST_NEWS_SCHEMA, ["ticker"]
        )
        if table.exists():
            # Use a sort-merge join: broadcasts from concurrent sessions would accumulate in memory.
            return table.read().hint("merge")
    return None


def _match(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join ``left`` with ``right`` on the response keys."""
    join_key = struct(*_RESPONSE_KEYS)
    return left.join(
        right.select(join_key.alias("other")), join_key == col("other"), how
    )


def _with_payloads(response_refs: DataFrame, data_dir: str) -> DataFrame:
    """Read the full responses for the given response keys and ``file`` paths."""
    files = [row.file for row in response_refs.select("file").distinct().collect()]
    responses = read_table_files(
        response_refs.sparkSession, data_dir, _RESPONSES_TABLE, files
    )
    return _match(responses, response_refs, "left_semi")


def count_demand(
    messages: DataFrame,
    tracked: DataFrame,
    prev_lookups: DataFrame,
    run_dates: RunDates = None,
) -> DataFrame:
    """Count new ``messages`` and those ``due`` per date and ticker, and flag ``tracked`` tickers.

    For tracked tickers, ``due`` counts new messages plus those still pending in ``prev_lookups``.
    """
    run_date = col("msg_time").cast("date").alias("run_date")
    one = lit(1).cast("bigint")
    incoming = decode_tickers(messages).select(
        run_date, "ticker", one.alias("messages"), one.alias("due")
    )
    pending = prev_lookups.filter(col("waiting") > 0).select(
        "run_date", "ticker", lit(0), "waiting"
    )
    return (
        filter_by_run_dates(incoming, run_dates)
        .union(pending)
        .groupBy("run_date", "ticker")
        .agg(F.sum("messages").alias("messages"), F.sum("due").alias("due"))
        .join(tracked, ["run_date", "ticker"], "left")
        .withColumn("tracked", col("boards").isNotNull())
        .withColumn("due", when(col("tracked"), col("due")).otherwise(0))
    )


def look_up(message_counts: DataFrame, latest: DataFrame) -> DataFrame:
    """Match due messages to the latest response, or count them as ``waiting`` if there is none."""
    row_count = array_size("rows").alias("size")
    responses = latest.select(
        "ticker", lit(True).alias("tracked"), "fetch_id", "problem", row_count
    )
    served_count = when(col("fetch_id").isNotNull(), col("due")).otherwise(0)
    return message_counts.join(responses, ["ticker", "tracked"], "left").select(
        *("run_date", "ticker", "messages", "tracked", "fetch_id", "problem"),
        (served_count * coalesce("size", lit(0))).alias("rows_written"),
        served_count.alias("served"),
        (col("due") - served_count).alias("waiting"),
    )


def build_sentiment_rows(lookups: DataFrame, latest: DataFrame) -> DataFrame:
    """Return a copy of the ticker's sentiment rows for each message served in ``lookups``.

    Only counts are joined; rows for high-volume tickers are replicated afterwards across all cores.
    """
    by_ticker = lookups.filter(col("rows_written") > 0).groupBy("ticker")
    matched = by_ticker.agg(F.sum("served").alias("messages")).join(latest, "ticker")
    rows = col("rows").cast(f"array<struct<{RAW_SENTIMENT_SCHEMA}>>")
    replicated = replicate_rows(
        matched.select("ticker", "messages", rows), "messages", ["ticker"]
    )
    return replicated.select(inline("rows"))


def start_news(
    spark: SparkSession,
    config: StreamConfig,
    provider: Provider | None = None,
    lists: DataFrame | None = None,
) -> StreamingQuery:
    """Start appending sentiment rows to ``<output>/news``, and their lookups to ``news_lookups``.

    If ``lists`` is not provided, the ticker lists are loaded once at startup; a missing or
    unreadable list is treated as empty. Failed or malformed responses are recorded in the lookups
    and logged without stopping the stream. With a ``provider``, each batch first fetches news for
    its messages' tracked tickers and writes the responses to the landing area.
    """
    if config.output_mode == "complete":
        raise ValueError(
            "the news stream only adds rows; use output mode update or append"
        )
    name = config.session_stream(spark, _STREAM_NAME)
    output, lookups_path, latest_path = (
        f"{config.output}/{config.in_session(folder)}"
        for folder in (_STREAM_NAME, "news_lookups", "latest_news")
    )
    tracked = materialize(
        tracked_tickers(config.lists(spark) if lists is None else lists)
    )
    table = VersionedTable(spark, latest_path, _LATEST_NEWS_SCHEMA, ["ticker"])
    landing_path = table_path(config.data_dir, _RESPONSES_TABLE)
    if provider:
        filesystem.ensure_folder(spark, landing_path)

    def upsert_latest_news(response_refs: DataFrame, *fetched: DataFrame) -> None:
        prev_news = (
            None
            if fetched or table.exists()
            else _read_previous_session_news(spark, config)
        )
        with cached(get_latest_responses(response_refs, ["ticker"])) as latest_refs:
            unparsed = (
                latest_refs
                if prev_news is None
                else _match(latest_refs, prev_news, "left_anti")
            )
            updates = latest_news(
                union_all([_with_payloads(unparsed, config.data_dir), *fetched])
            )
            if prev_news is not None:
                updates = updates.unionByName(
                    _match(prev_news, latest_refs, "left_semi")
                )
            table.merge(updates, replace_if_newer("fetched_at", "fetch_id"))

    def process_batch(
        messages: DataFrame, response_refs: DataFrame, batch_id: int
    ) -> None:
        prev_lookups = read_files(
            spark, f"{lookups_path}/batch_id={batch_id - 1}", "parquet", _LOOKUP_SCHEMA
        )
        with cached(
            count_demand(messages, tracked, prev_lookups, config.run_dates)
        ) as message_counts:
            tickers = message_counts.filter("tracked").select("ticker")
            if provider:
                with cached(
                    fetch_responses(tickers, _RESPONSES_TABLE, provider)
                ) as fetched:
                    write_batch(fetched, landing_path, "parquet")
                    upsert_latest_news(response_refs, fetched)
            else:
                upsert_latest_news(response_refs)
            latest = table.look_up(tickers)
            folder = write_batch_folder(
                look_up(message_counts, latest), batch_id, lookups_path, "parquet"
            )
            lookups = read_files(spark, folder, "parquet", _LOOKUP_SCHEMA)
            rows = build_sentiment_rows(lookups, latest)
            write_batch_folder(
                rows, batch_id, output, config.format, config.compressed_options
            )
        if error_count := lookups.filter(col("problem").isNotNull()).count():
            log.warning(
                "%d lookups met a failed or malformed response; see %s",
                error_count,
                folder,
            )

    responses = stream_table(spark, config.data_dir, _RESPONSES_TABLE)
    file_path = col("_metadata.file_path").alias("file")
    inputs = [
        config.messages(spark, name),
        responses.select(*_RESPONSE_KEYS, file_path),
    ]
    checkpoint = config.checkpoint_of(name)
    return start_multi_stream_query(
        inputs, process_batch, checkpoint, config.output_mode, config.trigger()
    )


def read_sentiment(spark: SparkSession, config: StreamConfig) -> DataFrame:
    """Read the sentiment rows written so far for the run dates."""
    read_args = (
        f"{config.output}/{_STREAM_NAME}",
        config.format,
        RAW_SENTIMENT_SCHEMA,
        config.run_dates,
    )
    return read_date_partitions(
        spark, *read_args, date_column=SESSION, options=config.format_options
    )


def read_lookups(spark: SparkSession, config: StreamConfig) -> DataFrame:
    """Read the message counts and lookup results for each batch, date and ticker."""
    path = f"{config.output}/news_lookups"
    schema = f"{_LOOKUP_SCHEMA}, batch_id bigint"
    return read_date_partitions(
        spark, path, "parquet", schema, config.run_dates, date_column=SESSION
    )


def news_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages through the news job and return the rows it wrote."""
    config = StreamConfig.replay(spark, data_dir)
    run_streams(lambda: start_news(spark, config))
    return read_sentiment(spark, config)
