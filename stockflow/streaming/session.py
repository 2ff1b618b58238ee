"""Run the news and intraday streams together as a time-limited market session."""

import logging
import time
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stockflow.config import StreamConfig
from stockflow.sinks.streams import run_streams
from stockflow.sources.fetch import Provider
from stockflow.streaming.intraday import get_discarded_polls, read_polls, start_intraday
from stockflow.streaming.news import read_lookups, start_news
from stockflow.streaming.polling import start_intraday_requests
from stockflow.workspace import materialize

log = logging.getLogger(__name__)

# Maximum number of run dates processed concurrently during a backfill.
_MAX_CONCURRENT_DATES = 5

# Keyed by response table: ``news_responses``, ``intraday_responses`` or both.
Providers = Mapping[str, Provider] | None


def run_session(
    spark: SparkSession,
    params: StreamConfig | Mapping[str, object],
    providers: Providers = None,
) -> DataFrame:
    """Run both streams until the timeout and return the :func:`session_ledger`.

    Each stream has its own checkpoint, so rerunning the session resumes both. With ``providers``,
    the session makes its own requests; otherwise it reads responses landed by other jobs. If any
    query fails, the others are stopped and the error is raised.
    """
    config = (
        params if isinstance(params, StreamConfig) else StreamConfig.from_params(params)
    )
    news_provider, intraday_provider = map(
        (providers or {}).get, ("news_responses", "intraday_responses")
    )
    if intraday_provider and config.run_dates is None:
        raise ValueError("name the run date whose lists are to be polled")
    log.info("starting a market session with %s", config)
    # In drain mode, a stream reads only the data available at startup, so polling must run first.
    sessions = config.sessions()
    deadline = time.monotonic() + config.timeout
    batch_size = _MAX_CONCURRENT_DATES if config.drain else max(len(sessions), 1)
    for offset in range(0, len(sessions), batch_size):
        session_batch = sessions[offset : offset + batch_size]
        sessions_to_poll = session_batch if intraday_provider else []
        pollers = [
            partial(start_intraday_requests, spark, s, intraday_provider, *s.run_dates)
            for s in sessions_to_poll
        ]
        # Each date has one file per board; materialize the lists so both streams share one read.
        inputs = [
            (session, materialize(session.lists(spark))) for session in session_batch
        ]
        writers = [
            partial(start_news, spark, session, news_provider, lists)
            for session, lists in inputs
        ]
        writers += [
            partial(start_intraday, spark, session, lists) for session, lists in inputs
        ]
        for start_fns in (pollers, writers) if config.drain else (pollers + writers,):
            run_streams(*start_fns, timeout=deadline - time.monotonic())
    return session_ledger(spark, config)


def session_ledger(spark: SparkSession, config: StreamConfig) -> DataFrame:
    """Count the input rows read and accepted per feed and run date, across session restarts."""
    news_counts = read_lookups(spark, config).select(
        lit("news").alias("feed"),
        "run_date",
        col("messages").alias("read"),
        when(col("tracked"), col("messages")).otherwise(0).alias("accepted"),
    )
    polls = read_polls(spark, config)
    discarded_polls = get_discarded_polls(polls).select(
        "round_id", lit(True).alias("discarded")
    )
    intraday_counts = polls.join(discarded_polls.distinct(), "round_id", "left").select(
        lit("intraday").alias("feed"),
        "run_date",
        col("responses").alias("read"),
        when(col("discarded"), 0).otherwise(col("listed")).alias("accepted"),
    )
    return (
        news_counts.unionByName(intraday_counts)
        .groupBy("feed", "run_date")
        .agg(F.sum("read").alias("rows_read"), F.sum("accepted").alias("rows_accepted"))
    )
