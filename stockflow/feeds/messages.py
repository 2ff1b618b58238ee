"""Read and decode broker messages that signal ticker activity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stockflow.functions.binding import bind
from stockflow.functions.json import string_field
from stockflow.functions.text import empty_to_null, utf8_text
from stockflow.operators.columns import with_columns_computed_once
from stockflow.schemas import RECORD_KEYS
from stockflow.sources.tables import read_table


def read_deduplicated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages from the landing table, dropping redelivered duplicates."""
    messages = read_table(spark, data_dir, "topic_messages")
    return messages.select(*RECORD_KEYS, "msg_time", "msg_value").distinct()


def _parse_ticker(text: Column) -> Column:
    json_ticker = bind(string_field(text, "ticker"), empty_to_null)
    return when(text.startswith("{"), json_ticker).otherwise(text)


def decode_tickers(messages: DataFrame) -> DataFrame:
    """Return each message's record key, ``msg_time`` and ``ticker`` (null if unparseable).

    The payload is either a plain ticker, used as is, or a JSON object with a ``ticker`` string.
    """
    decoded = with_columns_computed_once(
        messages, ticker=bind(utf8_text(col("msg_value")), _parse_ticker)
    )
    return decoded.select(*RECORD_KEYS, "msg_time", "ticker")


def decode_valid_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and drop those without a ticker. Redelivered duplicates are kept."""
    return decode_tickers(messages).filter(col("ticker").isNotNull())


def decode_text(messages: DataFrame) -> DataFrame:
    """Return each message's record key, ``msg_time`` and unparsed UTF-8 payload as ``value``."""
    return messages.select(
        *RECORD_KEYS, "msg_time", utf8_text(col("msg_value")).alias("value")
    )
