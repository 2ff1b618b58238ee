"""Archive the raw message stream."""

import json
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from stockflow.config import StreamConfig
from stockflow.feeds.messages import decode_text
from stockflow.formats import BUILT_IN_FORMATS
from stockflow.operators.columns import union_all
from stockflow.operators.latest import deduplicate_stream
from stockflow.schemas import RECORD_KEYS
from stockflow.sinks.streams import run_streams, write_stream
from stockflow.sources.broker import LATEST, offsets_by_partition
from stockflow.sources.folders import read_files
from stockflow.sources.tables import parse_date, read_table

_ARCHIVE_SCHEMA = "topic string, msg_partition int, msg_offset bigint, msg_time timestamp_ntz, value string"


def _get_archive_name(config: StreamConfig) -> str:
    return f"messages/{config.format}"


def start_archive(
    spark: SparkSession, config: StreamConfig, *, once: bool = False
) -> StreamingQuery:
    """Start a query that appends the subscribed messages, decoded as text, to the archive.

    Each format has its own output folder and checkpoint. If ``once`` is set, redelivered records
    are deduplicated.
    """
    name = _get_archive_name(config)
    messages = decode_text(config.messages(spark, name))
    return write_stream(
        deduplicate_stream(messages, RECORD_KEYS) if once else messages,
        f"{config.output}/{name}",
        config.checkpoint_of(name),
        config.format,
        options=config.format_options,
        trigger=config.trigger(),
    )


def read_archive(spark: SparkSession, config: StreamConfig) -> DataFrame:
    """Read the messages archived in the configured format."""
    path = f"{config.output}/{_get_archive_name(config)}"
    return read_files(
        spark, path, config.format, _ARCHIVE_SCHEMA, config.format_options
    )


def _run_archive_streams(
    spark: SparkSession,
    label_column: str,
    configs: dict[str, StreamConfig],
    *,
    once: bool,
) -> DataFrame:
    run_streams(
        *(
            partial(start_archive, spark, config, once=once)
            for config in configs.values()
        )
    )
    archives = [
        read_archive(spark, config).select(lit(name).alias(label_column), "*")
        for name, config in configs.items()
    ]
    return union_all(archives)


def topic_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all messages in each built-in format, then read back and union the archives."""
    config = StreamConfig.replay(spark, data_dir)
    configs = {fmt: replace(config, format=fmt) for fmt in BUILT_IN_FORMATS}
    return _run_archive_streams(spark, "output_format", configs, once=False)


def get_starting_offsets_json(
    messages: DataFrame, topics: list[str], day: date | str
) -> str:
    """Build starting offsets JSON from each partition's first message on or after ``day``."""
    in_date_range = col("msg_time") >= lit(parse_date(day)).cast("timestamp_ntz")
    first_offset = coalesce(F.min(when(in_date_range, col("msg_offset"))), lit(LATEST))
    return json.dumps(
        offsets_by_partition(messages.filter(col("topic").isin(topics)), first_offset)
    )


def topic_replay_from_offsets(
    spark: SparkSession,
    data_dir: str,
    topic: str = "ticker_events",
    day: date | str = "2024-03-06",
) -> DataFrame:
    """Replay a topic from the earliest offsets, the latest, and explicit offsets for ``day``."""
    explicit_offsets = get_starting_offsets_json(
        read_table(spark, data_dir, "topic_messages"), [topic], day
    )
    offsets_by_mode = {
        "earliest": "earliest",
        "latest": "latest",
        "explicit": explicit_offsets,
    }
    make_config = partial(
        StreamConfig.replay, spark, data_dir, topics=topic, format="parquet"
    )
    configs = {
        mode: make_config(starting_offset=offset)
        for mode, offset in offsets_by_mode.items()
    }
    return _run_archive_streams(spark, "start_mode", configs, once=True).drop("topic")
