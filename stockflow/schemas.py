"""Explicit schemas for the input tables and file outputs. Schema inference is never used."""

PRICE_TYPE = "decimal(18,4)"
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_FIELDS = (
    ", ".join(f"{name} {PRICE_TYPE}" for name in PRICE_COLUMNS) + ", volume bigint"
)

# A run is one board collected on one date; a record is one message in the broker's log.
RUN_KEYS = ("board_id", "run_date")
RECORD_KEYS = ("topic", "msg_partition", "msg_offset")

# Partition by date first, so one date can be read without listing the others.
RUN_PARTITION_COLUMNS = ("run_date", "board_id")
RUN_FIELDS = "board_id bigint, run_date date"

# Column names of the text files exported to downstream consumers.
RAW_BAR_COLUMNS = ("timestamp", "open", "high", "low", "close", "volume")
RAW_MOVER_COLUMNS = ("ticker", "price", "change_amount", "change_percentage", "volume")

RAW_BAR_SCHEMA = "ticker string, " + ", ".join(
    f"{name} string" for name in RAW_BAR_COLUMNS
)
RAW_SENTIMENT_SCHEMA = "ticker string, timestamp string, sentiment string"

_RESPONSE_FIELDS = "fetched_at timestamp_ntz, http_status int, body string"

TABLE_SCHEMAS = {
    "ranking_pages": f"fetch_id bigint, board_id bigint, run_date date, {_RESPONSE_FIELDS}",
    "daily_responses": f"fetch_id bigint, run_date date, ticker string, {_RESPONSE_FIELDS}",
    "movers_responses": f"fetch_id bigint, board_id bigint, run_date date, {_RESPONSE_FIELDS}",
    "intraday_responses": (
        "fetch_id bigint, round_id bigint, board_id bigint, run_date date, ticker string, "
        f"{_RESPONSE_FIELDS}"
    ),
    "news_responses": f"fetch_id bigint, ticker string, {_RESPONSE_FIELDS}",
    "watch_lists": "board_id bigint, run_date date, body string",
    "topic_messages": (
        "msg_offset bigint, topic string, msg_partition int, msg_key binary, msg_value binary, "
        "msg_time timestamp_ntz, time_type int"
    ),
    "minute_bars": f"ticker string, bar_time timestamp_ntz, {BAR_FIELDS}, loaded_at timestamp_ntz",
    "daily_bars": f"ticker string, bar_date date, {BAR_FIELDS}, loaded_at timestamp_ntz",
    "news_sentiment": "ticker string, news_date date, sentiment string, loaded_at timestamp_ntz",
}
