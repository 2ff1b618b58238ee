"""Stream intraday minute bars with all-or-nothing output for each polling round.

Polling rounds have no completion marker, and a failed response may land a day after the rest of
its round. Bars are therefore published immediately and rolled back in the rare case that a later
batch fails their round. A ledger tracks which batch partitions each round was written to.
"""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery

from stockflow import filesystem
from stockflow.config import SESSION, StreamConfig
from stockflow.feeds.bars import data_lines, has_all_cells, text_cells
from stockflow.feeds.responses import status_200
from stockflow.operators.columns import union_all
from stockflow.operators.skew import (
    find_skewed_keys,
    salted_join,
    ensure_min_parallelism,
)
from stockflow.schemas import RUN_KEYS, RAW_BAR_SCHEMA
from stockflow.sinks.files import overwrite_partitions, write_batch
from stockflow.sinks.streams import for_each_batch, run_streams
from stockflow.sinks.table import VersionedTable
from stockflow.sources.folders import read_date_partitions, read_folders
from stockflow.sources.tables import filter_by_run_dates
from stockflow.sources.ticker_lists import parse_list_entries
from stockflow.workspace import cached, materialize

log = logging.getLogger(__name__)

_STREAM_NAME = "intraday"
_REQUEST_KEYS = ("round_id", *RUN_KEYS, "ticker")
_RESPONSES_PER_TASK = 1_000
_PARTITION_COLUMNS = ["run_date", "batch_id"]
_OUTPUT_SCHEMA = f"round_id bigint, {RAW_BAR_SCHEMA}, run_date date, batch_id bigint"
_LEDGER_SCHEMA = (
    "round_id bigint, run_date date, batch_id bigint, responses bigint, listed bigint, "
    "failures bigint"
)


def poll_ledger(spark: SparkSession, config: StreamConfig) -> VersionedTable:
    """Open the ledger of total, listed and failed listed response counts per round and batch."""
    keys = ["round_id", "run_date", "batch_id"]
    path = f"{config.output}/{config.in_session('intraday_polls')}"
    return VersionedTable(spark, path, _LEDGER_SCHEMA, keys)


def read_polls(spark: SparkSession, config: StreamConfig) -> DataFrame:
    """Read the :func:`poll_ledger` entries of every session covered by the run dates."""
    session_dates = filesystem.list_partition_values(
        spark, f"{config.output}/intraday_polls", SESSION
    )
    sessions = replace(
        config, run_dates=config.run_dates or session_dates or None
    ).sessions()
    entries = union_all(poll_ledger(spark, session).read() for session in sessions)
    return filter_by_run_dates(entries, config.run_dates)


def get_discarded_polls(ledger: DataFrame) -> DataFrame:
    """Return the ledger entries with failures, whose polling rounds are discarded."""
    return ledger.filter(col("failures") > 0)


def count_listings(lists: DataFrame) -> DataFrame:
    """Count the occurrences of each ticker on each run's list, as ``listings``."""
    return (
        parse_list_entries(lists)
        .groupBy(*RUN_KEYS, "ticker")
        .agg(F.count("*").alias("listings"))
    )


def count_requests(responses: DataFrame, listings: DataFrame) -> DataFrame:
    """Count ``responses`` and ``failures`` per request and add ``listings`` (null if unlisted)."""
    counts = responses.groupBy(*_REQUEST_KEYS).agg(
        F.count("*").alias("responses"), count_if(~status_200()).alias("failures")
    )
    return counts.join(listings, [*RUN_KEYS, "ticker"], "left")


def tally_polls(requests: DataFrame) -> DataFrame:
    """Count total, listed and failed listed responses per polling round and run date."""

    def sum_if_listed(count_col: str) -> Column:
        return F.sum(when(col("listings").isNull(), 0).otherwise(col(count_col)))

    return requests.groupBy("round_id", "run_date").agg(
        F.sum("responses").alias("responses"),
        sum_if_listed("responses").alias("listed"),
        sum_if_listed("failures").alias("failures"),
    )


def extract_accepted_bars(
    responses: DataFrame, requests: DataFrame, discarded: DataFrame
) -> DataFrame:
    """Extract the six-field bar rows, once per listing, excluding ``discarded`` polling rounds.

    Requests are filtered using only their counts, so response bodies go through one salted join.
    """
    accepted = requests.dropna(subset="listings").join(
        discarded, "round_id", "left_anti"
    )
    skewed_keys = find_skewed_keys(
        requests, _REQUEST_KEYS, _RESPONSES_PER_TASK, counted_in="responses"
    )
    matched = salted_join(
        ensure_min_parallelism(responses, "fetch_id"),
        accepted,
        _REQUEST_KEYS,
        hot=skewed_keys,
    )
    per_listing = matched.withColumn("listing", explode(sequence(lit(1), "listings")))
    lines = data_lines(per_listing).filter(has_all_cells())
    return lines.select("round_id", "run_date", "ticker", *text_cells())


def start_intraday(
    spark: SparkSession, config: StreamConfig, lists: DataFrame | None = None
) -> StreamingQuery:
    """Start appending bars to ``<output>/intraday/run_date=<date>``, once per refresh interval.

    The ticker ``lists``, unless given, are loaded once, now.
    """
    name = config.session_stream(spark, _STREAM_NAME)
    listings = materialize(
        count_listings(config.lists(spark) if lists is None else lists)
    )
    ledger = poll_ledger(spark, config)

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).cast("bigint")
        with cached(count_requests(responses, listings)) as requests:
            ledger.upsert(tally_polls(requests).withColumn("batch_id", batch_id_col))
            with cached(ledger.look_up(requests.select("round_id"))) as entries:
                discarded = get_discarded_polls(entries)
                bars = extract_accepted_bars(responses, requests, discarded)
                _publish(config, bars.withColumn("batch_id", batch_id_col))
                failed_in_batch = discarded.filter(col("batch_id") == batch_id).select(
                    "round_id"
                )
                if count := failed_in_batch.count():
                    log.warning(
                        "failed requests discard %d rounds; see %s", count, ledger.path
                    )
                    if batch_id > 0:
                        _roll_back_failed_rounds(
                            spark, config, entries, failed_in_batch, batch_id
                        )

    responses = filter_by_run_dates(
        config.landed(spark, "intraday_responses"), config.run_dates
    )
    trigger = config.trigger(config.refresh_interval)
    return for_each_batch(
        responses, process_batch, config.checkpoint_of(name), trigger=trigger
    )


def _publish(config: StreamConfig, bars: DataFrame) -> None:
    path = f"{config.output}/{_STREAM_NAME}"
    overwrite_partitions(
        bars, path, _PARTITION_COLUMNS, config.format, config.format_options
    )


def _roll_back_failed_rounds(
    spark: SparkSession,
    config: StreamConfig,
    ledger: DataFrame,
    failed: DataFrame,
    batch_id: int,
) -> None:
    """Rewrite earlier batch partitions in one job to remove bars from ``failed`` polling rounds.

    The retained bars are first staged in the checkpoint directory. If the rewrite is then
    interrupted, the replayed batch completes it from the staged copy.
    """
    path = f"{config.output}/{_STREAM_NAME}"
    fmt = config.format
    options = config.format_options
    staging = (
        f"{config.checkpoint_of(config.in_session(_STREAM_NAME))}/rewrites/{batch_id}"
    )
    retained = VersionedTable(spark, f"{staging}/kept", _OUTPUT_SCHEMA)
    if retained.label() == "done":
        return

    def get_partition_paths(df: DataFrame) -> set[str]:
        partitions = df.select(*_PARTITION_COLUMNS).distinct().collect()
        return {
            f"{path}/run_date={run_date}/batch_id={batch}"
            for run_date, batch in partitions
        }

    published = ledger.filter((col("batch_id") < batch_id) & (col("listed") > 0))
    affected_paths = get_partition_paths(
        published.join(failed, "round_id", "left_semi")
    )
    if not affected_paths:
        return
    if not retained.exists():
        bars = read_folders(spark, path, affected_paths, fmt, _OUTPUT_SCHEMA, options)
        retained.replace(bars.join(failed, "round_id", "left_anti"))
    _publish(config, retained.read().hint("rebalance", *_PARTITION_COLUMNS))
    # A partition overwrite skips partitions with no remaining rows, so clear those explicitly.
    write_batch(
        retained.read().drop(*_PARTITION_COLUMNS).limit(0),
        f"{staging}/blank",
        fmt,
        "overwrite",
        options,
    )
    for stale_path in affected_paths - get_partition_paths(retained.read()):
        filesystem.overwrite_files(
            spark, f"{stale_path}/part-*", f"{staging}/blank/part-*"
        )
    retained.truncate(label="done")


def read_intraday(spark: SparkSession, config: StreamConfig) -> DataFrame:
    """Read the bars written so far for the run dates, with bar fields as strings."""
    path = f"{config.output}/{_STREAM_NAME}"
    schema = f"round_id bigint, run_date date, {RAW_BAR_SCHEMA}"
    options = config.format_options
    return read_date_partitions(
        spark, path, config.format, schema, config.run_dates, options=options
    )


def intraday_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed polls through the intraday job and return the rows it wrote."""
    config = StreamConfig.replay(spark, data_dir)
    run_streams(lambda: start_intraday(spark, config))
    return read_intraday(spark, config)
