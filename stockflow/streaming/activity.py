"""Ticker activity by event time. Redelivered records are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window
from pyspark.sql.streaming import StreamingQuery

from stockflow.config import StreamConfig
from stockflow.feeds.messages import decode_valid_messages
from stockflow.functions.clock import MINUTE, duration
from stockflow.operators.latest import deduplicate_stream
from stockflow.operators.ordered import merge_spans
from stockflow.schemas import RECORD_KEYS
from stockflow.sinks.streams import for_each_batch
from stockflow.sinks.table import VersionedTable
from stockflow.streaming.live_table import LiveTable
from stockflow.workspace import cached

WINDOWS = LiveTable(
    "message_windows",
    "ticker string, window_start timestamp_ntz, window_end timestamp_ntz, messages bigint",
    keys=("ticker", "window_start"),
)
BURSTS = LiveTable(
    "message_bursts",
    "ticker string, first_time timestamp_ntz, last_time timestamp_ntz, messages bigint",
    keys=("ticker", "first_time"),
)

_BURST_GAP = 5 * MINUTE


def _stream_deduplicated_records(
    spark: SparkSession, config: StreamConfig, table: LiveTable
) -> DataFrame:
    return deduplicate_stream(
        decode_valid_messages(config.messages(spark, table.name)), RECORD_KEYS
    )


def start_message_windows(spark: SparkSession, config: StreamConfig) -> StreamingQuery:
    """Start a query that counts messages per ticker in 15-minute windows sliding by 5 minutes."""
    counts = (
        _stream_deduplicated_records(spark, config, WINDOWS)
        .groupBy("ticker", window("msg_time", "15 minutes", "5 minutes"))
        .agg(count("*").alias("messages"))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .drop("window")
    )
    return WINDOWS.feed(counts, config, VersionedTable.upsert, "update")


def stream_message_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all messages and return the sliding window counts."""
    return WINDOWS.replay(spark, data_dir, start_message_windows)


def _merge_bursts(spans: DataFrame) -> DataFrame:
    return merge_spans(spans, ["ticker"], _BURST_GAP, "messages")


def _upsert_bursts(table: VersionedTable, new_bursts: DataFrame, label: str) -> None:
    """Merge a batch's bursts with stored bursts within the gap, deleting any superseded rows."""
    time_bounds = new_bursts.groupBy("ticker").agg(
        (F.min("first_time") - duration(_BURST_GAP)).alias("since"),
        (F.max("last_time") + duration(_BURST_GAP)).alias("until"),
    )
    overlaps = (col("last_time") >= col("since")) & (col("first_time") <= col("until"))
    # A literal lower bound on the date lets the scan skip the files of older bursts.
    min_date = lit(time_bounds.agg(F.min("since").cast("date")).first()[0])
    recent_bursts = table.read().filter(
        col("last_time") >= min_date.cast("timestamp_ntz")
    )
    candidates = (
        recent_bursts.join(time_bounds, "ticker")
        .filter(overlaps)
        .drop("since", "until")
    )
    with cached(candidates), cached(
        _merge_bursts(candidates.unionByName(new_bursts))
    ) as merged:
        superseded = candidates.join(merged, table.keys, "left_anti")
        table.upsert(merged.subtract(candidates), label, deletes=superseded)


def start_message_bursts(spark: SparkSession, config: StreamConfig) -> StreamingQuery:
    """Start a query that sessionizes each ticker's messages into bursts.

    A burst is a sequence of messages at most 5 minutes apart, and needs only one fetch. Spark's
    session windows would require a watermark and one task per ticker. Here, late messages can
    still extend or merge stored bursts, and high-volume tickers are pre-aggregated.
    """
    table = BURSTS.open(spark, config)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        spans = batch_df.select("ticker", "msg_time", "msg_time", lit(1)).toDF(
            *table.schema.names
        )
        if table.label() == label:
            # Already committed, but the batch must still be consumed for Spark to save its state.
            batch_df.write.format("noop").mode("append").save()
        elif not table.exists():
            table.upsert(_merge_bursts(spans), label)
        else:
            with cached(_merge_bursts(spans)) as new_bursts:
                _upsert_bursts(table, new_bursts, label)

    records = _stream_deduplicated_records(spark, config, BURSTS)
    checkpoint = config.checkpoint_of(BURSTS.name)
    return for_each_batch(records, process_batch, checkpoint, trigger=config.trigger())


def stream_message_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all messages and return the resulting bursts."""
    return BURSTS.replay(spark, data_dir, start_message_bursts)
