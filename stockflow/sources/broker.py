"""Read the message stream from a Kafka broker or from Parquet files with the same fields."""

import json
import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit

from stockflow import filesystem
from stockflow.functions.clock import to_utc_ntz
from stockflow.schemas import TABLE_SCHEMAS
from stockflow.sources.tables import stream_files

ALL_TOPICS = "*"

# Kafka's sentinel values for a partition's earliest and latest offsets in startingOffsets JSON.
EARLIEST, LATEST = -2, -1

_BROKER_ADDRESSES_PATTERN = re.compile(r"[^/,]+:[0-9]+(,[^/,]+:[0-9]+)*")


@dataclass(frozen=True)
class Subscription:
    """The source, topics and starting offsets of a message stream.

    ``server`` is ``host:port[,host:port...]`` for a broker, or the path to message files.
    ``topics`` is a comma-separated list, or ``*``. ``starting_offset`` is ``earliest``,
    ``latest``, or JSON like ``{"topic": {"0": 23, "1": -1}}``.
    """

    server: str
    topics: str = ALL_TOPICS
    starting_offset: str = "latest"

    def __post_init__(self):
        if not self.topic_names:
            raise ValueError("name at least one topic")
        self.explicit_offsets()

    @property
    def topic_names(self) -> list[str]:
        """The subscribed topics."""
        return [name.strip() for name in self.topics.split(",") if name.strip()]

    @property
    def is_broker(self) -> bool:
        """Whether ``server`` is a broker address rather than a file path."""
        return _BROKER_ADDRESSES_PATTERN.fullmatch(self.server) is not None

    def explicit_offsets(self) -> list[tuple[str, int, int]]:
        """Parse JSON starting offsets into ``(topic, partition, offset)`` tuples."""
        if self.starting_offset in ("earliest", "latest"):
            return []
        error_message = (
            f"expected earliest, latest or JSON offsets, got {self.starting_offset!r}"
        )
        try:
            offsets = [
                (topic, int(partition), offset)
                for topic, partitions in json.loads(self.starting_offset).items()
                for partition, offset in partitions.items()
            ]
        except (AttributeError, TypeError, ValueError) as error:
            raise ValueError(error_message) from error
        if any(
            type(offset) is not int or offset < EARLIEST for _, _, offset in offsets
        ):
            raise ValueError(error_message)
        return offsets

    def kafka_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.server,
            "startingOffsets": self.starting_offset,
        }
        if self.topics == ALL_TOPICS:
            return {**options, "subscribePattern": ".*"}
        return {**options, "subscribe": ",".join(self.topic_names)}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the message table schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        "topic",
        col("partition").alias("msg_partition"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        to_utc_ntz(col("timestamp")).alias("msg_time"),
        col("timestampType").alias("time_type"),
    )


def stream_messages(
    spark: SparkSession,
    subscription: Subscription,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the subscribed records for the query that checkpoints to ``checkpoint``.

    Starting offsets apply only to a query's first run. For both files and brokers, they are
    resolved once and saved in the checkpoint, which takes precedence on every restart.
    """
    if subscription.is_broker:
        reader = spark.readStream.format("kafka").options(
            **subscription.kafka_options()
        )
        return from_kafka_records(reader.load())

    messages = stream_files(
        spark, subscription.server, TABLE_SCHEMAS["topic_messages"], max_files
    )
    offsets_path = f"{checkpoint}/starting_offsets.json"
    offsets_json = filesystem.read_text(spark, offsets_path)
    if offsets_json is None:
        offsets_json = json.dumps(_resolve_starting_offsets(spark, subscription))
        filesystem.create_text_file(spark, offsets_path, offsets_json)
    offsets_by_topic = from_json(lit(offsets_json), "map<string,map<string,bigint>>")
    start_offset = offsets_by_topic[col("topic")][col("msg_partition").cast("string")]
    # Partitions with no saved offset, such as those added after the first run, are read in full.
    in_offset_range = coalesce(col("msg_offset") >= start_offset, lit(True))
    return _filter_subscribed_topics(messages, subscription).filter(in_offset_range)


def offsets_by_partition(
    messages: DataFrame, offset_agg: Column
) -> dict[str, dict[int, int]]:
    """Compute ``offset_agg`` per topic and partition, as ``{topic: {partition: offset}}``."""
    offsets = defaultdict(dict)
    for topic, partition, offset in (
        messages.groupBy("topic", "msg_partition").agg(offset_agg).collect()
    ):
        offsets[topic][partition] = offset
    return offsets


def _filter_subscribed_topics(
    messages: DataFrame, subscription: Subscription
) -> DataFrame:
    if subscription.topics == ALL_TOPICS:
        return messages
    return messages.filter(col("topic").isin(subscription.topic_names))


def _resolve_starting_offsets(spark: SparkSession, subscription: Subscription) -> dict:
    """Resolve each partition's starting offset. Those missing from the JSON default to latest."""
    if subscription.starting_offset == "earliest":
        return {}
    messages = spark.read.schema(TABLE_SCHEMAS["topic_messages"]).parquet(
        subscription.server
    )
    offsets = offsets_by_partition(
        _filter_subscribed_topics(messages, subscription), F.max("msg_offset") + 1
    )
    for topic, partition, offset in subscription.explicit_offsets():
        if offset == EARLIEST:
            offsets[topic].pop(partition, None)
        elif offset != LATEST:
            offsets[topic][partition] = offset
    return offsets
