"""Compute the delay between each message and the next successful news fetch for its ticker.

A stream-stream outer join would drop late rows and match every message of a high-volume ticker
with every nearby fetch. Instead both inputs are persisted, and each batch runs an as-of join for
only the messages whose match it can change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from stockflow.config import StreamConfig
from stockflow.feeds.messages import decode_valid_messages
from stockflow.feeds.responses import status_200
from stockflow.functions.clock import MINUTE, duration, floor_minutes, millis_between
from stockflow.operators.ordered import asof_join
from stockflow.schemas import RECORD_KEYS
from stockflow.sinks.streams import start_multi_stream_query
from stockflow.streaming.live_table import LiveTable
from stockflow.workspace import cached

_MAX_DELAY_MINUTES = 2

# Both tables are looked up by ticker and time slot; the slot width equals the maximum delay.
_SLOT_KEYS = ("day", "ticker", "slot")
_SLOT_FIELDS = "day date, ticker string, slot timestamp_ntz"

FETCHES = LiveTable(
    "news_fetches",
    f"{_SLOT_FIELDS}, fetch_id bigint, fetched_at timestamp_ntz",
    keys=(*_SLOT_KEYS, "fetch_id"),
    partition_by="day",
)
DELAYS = LiveTable(
    "fetch_delays",
    f"{_SLOT_FIELDS}, topic string, msg_partition int, msg_offset bigint, msg_time timestamp_ntz, "
    "fetch_id bigint, delay_ms bigint",
    keys=(*_SLOT_KEYS, *RECORD_KEYS),
    partition_by="day",
)


def _with_slot(df: DataFrame, time_col: str) -> DataFrame:
    slot = floor_minutes(col(time_col), _MAX_DELAY_MINUTES)
    return df.withColumns({"day": col(time_col).cast("date"), "slot": slot})


def _expand_to_adjacent_slots(
    df: DataFrame, time_col: str, direction: int
) -> DataFrame:
    """Return the distinct slots in ``df`` plus the next (1) or previous (-1) slot of each."""
    bounds = array(
        time_col, col(time_col) + duration(direction * _MAX_DELAY_MINUTES * MINUTE)
    )
    return (
        _with_slot(df.withColumn("end", explode(bounds)), "end")
        .select(*_SLOT_KEYS)
        .distinct()
    )


def _match(messages: DataFrame, fetches: DataFrame) -> DataFrame:
    matched = asof_join(
        messages,
        fetches.select("ticker", "fetch_id", "fetched_at"),
        ["ticker"],
        "msg_time",
        "fetched_at",
        forward=True,
        tie_break="fetch_id",
        tolerance=_MAX_DELAY_MINUTES * MINUTE,
    )
    delay = millis_between(col("msg_time"), col("fetched_at"))
    return (
        _with_slot(matched, "msg_time").withColumn("delay_ms", delay).drop("fetched_at")
    )


def start_fetch_delays(spark: SparkSession, config: StreamConfig) -> StreamingQuery:
    """Start matching each message to its first fetch within two minutes, in any arrival order."""
    fetches = FETCHES.open(spark, config)
    delays = DELAYS.open(spark, config)

    def process_batch(messages: DataFrame, responses: DataFrame, batch_id: int) -> None:
        with cached(decode_valid_messages(messages).distinct()) as incoming, cached(
            responses
        ):
            fetches.upsert(_with_slot(responses, "fetched_at"))
            if not delays.exists():
                delays.upsert(_match(incoming, responses))
                return
            existing = delays.look_up(
                _expand_to_adjacent_slots(responses, "fetched_at", -1)
            )
            with cached(
                incoming.union(existing.select(*incoming.columns)).distinct()
            ) as affected:
                candidates = fetches.look_up(
                    _expand_to_adjacent_slots(affected, "msg_time", 1)
                )
                delays.upsert(_match(affected, candidates))

    successful_responses = config.landed(spark, "news_responses").filter(status_200())
    inputs = [
        config.messages(spark, DELAYS.name),
        successful_responses.drop("http_status", "body"),
    ]
    checkpoint = config.checkpoint_of(DELAYS.name)
    return start_multi_stream_query(
        inputs, process_batch, checkpoint, trigger=config.trigger()
    )


def stream_fetch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both inputs and return the matching fetch and delay for each valid message."""
    delays = DELAYS.replay(spark, data_dir, start_fetch_delays)
    return delays.select(*RECORD_KEYS, "ticker", "fetch_id", "delay_ms")
