"""Routing and offset audits for broker messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from stockflow.feeds.messages import decode_tickers, read_deduplicated_messages
from stockflow.functions.clock import millis_between
from stockflow.operators.ordered import with_block, with_preceding_max
from stockflow.operators.skew import salted_join
from stockflow.schemas import RECORD_KEYS
from stockflow.sources.tables import read_table
from stockflow.sources.ticker_lists import tracked_tickers
from stockflow.workspace import materialize


def message_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ticker and ``route``: tracked on that day, untracked or unreadable."""
    records = decode_tickers(read_deduplicated_messages(spark, data_dir)).select(
        *RECORD_KEYS, "ticker", col("msg_time").cast("date").alias("run_date")
    )
    tracked = tracked_tickers(read_table(spark, data_dir, "watch_lists"))
    route = (
        when(col("ticker").isNull(), "unreadable")
        .when(col("boards") > 0, "tracked")
        .otherwise("untracked")
    )
    joined = salted_join(materialize(records), tracked, ["run_date", "ticker"], "left")
    return joined.fillna(0, "boards").select(
        *RECORD_KEYS, "ticker", "boards", route.alias("route")
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count redeliveries, missing offsets and out-of-order timestamps per topic partition.

    Each partition's log is processed in blocks, so even a heavily skewed partition is distributed
    across the cluster.
    """
    partition_keys = ["topic", "msg_partition"]
    offset = col("msg_offset")
    ts = col("msg_time")
    blocks = with_block(messages, partition_keys, ["msg_offset"])
    records = with_preceding_max(
        blocks.groupBy(*RECORD_KEYS, "msg_time", "block").agg(
            count("*").alias("copies")
        ),
        partition_keys,
        ["msg_offset"],
        previous_offset=offset,
        latest_time=ts,
    )
    missing_offsets = coalesce(offset - col("previous_offset") - 1, lit(0))
    lateness_ms = greatest(millis_between(ts, col("latest_time")), lit(0))
    return records.groupBy(*partition_keys).agg(
        count("*").alias("records"),
        F.sum(col("copies") - 1).alias("redelivered"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.sum(missing_offsets).alias("missing_offsets"),
        count_if(missing_offsets > 0).alias("gaps"),
        count_if(ts < col("latest_time")).alias("late_records"),
        F.max(lateness_ms).alias("max_lateness_ms"),
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every topic partition of the message table."""
    return audit_offsets(read_table(spark, data_dir, "topic_messages"))
