"""Maintain live quotes, candles and price alerts from the intraday polls.

State is kept in the persisted tables. Every merge rule is order-independent and idempotent, so
late responses and replayed batches need no special handling.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lead, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from stockflow.config import StreamConfig
from stockflow.feeds import history
from stockflow.feeds.bars import latest_polled_bars, polled_bars
from stockflow.feeds.responses import status_200
from stockflow.functions.clock import floor_minutes
from stockflow.functions.prices import ohlcv_aggregates
from stockflow.operators.latest import latest_per_key
from stockflow.operators.skew import ensure_min_parallelism
from stockflow.schemas import BAR_FIELDS, PRICE_TYPE
from stockflow.sinks.table import VersionedTable, replace_if_newer
from stockflow.streaming.live_table import LiveTable
from stockflow.workspace import cached, materialize

_POLLED_BAR_SCHEMA = (
    f"ticker string, bar_time timestamp_ntz, {BAR_FIELDS}, fetched_at timestamp_ntz, "
    "fetch_id bigint"
)

QUOTES = LiveTable("quotes", _POLLED_BAR_SCHEMA, keys=("ticker",))
MINUTES = LiveTable(
    "live_minutes",
    f"{_POLLED_BAR_SCHEMA}, window_start timestamp_ntz, bar_date date",
    keys=("bar_date", "ticker", "window_start", "bar_time"),
    partition_by="bar_date",
)
CANDLES = LiveTable(
    "live_candles",
    f"ticker string, window_start timestamp_ntz, {BAR_FIELDS}, bars bigint, bar_date date",
    keys=("bar_date", "ticker", "window_start"),
    partition_by="bar_date",
)
ALERTS = LiveTable(
    "price_alerts",
    "ticker string, alert_date date, direction string, first_time timestamp_ntz, "
    f"reference_close {PRICE_TYPE}, extreme_close {PRICE_TYPE}",
    keys=("ticker", "alert_date", "direction"),
    partition_by="alert_date",
)


def _filter_successful_responses(responses: DataFrame) -> DataFrame:
    return ensure_min_parallelism(responses.filter(status_200()), "fetch_id")


def start_latest_quotes(spark: SparkSession, config: StreamConfig) -> StreamingQuery:
    """Maintain each ticker's latest minute bar; older bars that arrive late never overwrite it."""
    order_by = ("bar_time", "fetched_at", "fetch_id")

    def upsert_quotes(table: VersionedTable, responses: DataFrame) -> None:
        bars = polled_bars(
            _filter_successful_responses(responses).select(
                "ticker", "fetched_at", "fetch_id", "body"
            )
        )
        latest_bars = latest_per_key(bars, ["ticker"], *order_by, -col("line_no"))
        table.merge(latest_bars.drop("line_no"), replace_if_newer(*order_by))

    return QUOTES.feed(
        config.landed(spark, "intraday_responses"), config, upsert_quotes
    )


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landed polls and return the quote table."""
    return QUOTES.replay(spark, data_dir, start_latest_quotes).drop("fetch_id")


def start_live_candles(
    spark: SparkSession, config: StreamConfig, width: int = 5
) -> StreamingQuery:
    """Maintain ``width``-minute candles, updating them when a later poll revises a minute bar.

    A high or low can't be retracted from an aggregate, so the latest version of each minute bar is
    also stored, and the candles affected by a batch are recomputed from those bars.
    """
    minute_table = MINUTES.open(spark, config)
    window_start = floor_minutes(col("bar_time"), width)

    def upsert_candles(table: VersionedTable, responses: DataFrame) -> None:
        latest_bars = history.with_bar_date(
            latest_polled_bars(_filter_successful_responses(responses))
        )
        with cached(latest_bars.withColumn("window_start", window_start)) as bars:
            minute_table.merge(bars, replace_if_newer("fetched_at", "fetch_id"))
            if table.exists():
                bars = minute_table.look_up(bars.select(*table.keys).distinct())
            candles = bars.groupBy(*table.keys).agg(
                *ohlcv_aggregates("bar_time"), count("*").alias("bars")
            )
            table.merge(candles, lambda _, new: new)

    return CANDLES.feed(
        config.landed(spark, "intraday_responses"), config, upsert_candles
    )


def stream_live_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landed polls and return the five-minute candles."""
    return CANDLES.replay(spark, data_dir, start_live_candles).drop("bar_date")


def _read_reference_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid daily closes, each effective after ``bar_date`` and through ``next_date``."""
    return history.daily_closes(spark, data_dir).select(
        "ticker",
        "bar_date",
        lead("bar_date").over(history.ticker_date_window()).alias("next_date"),
        col("close_price").alias("reference_close"),
    )


def _detect_price_alerts(
    prices: DataFrame, closes: DataFrame, move: Decimal
) -> DataFrame:
    alert_date = col("alert_date")
    is_effective = (col("bar_date") < alert_date) & (
        alert_date <= coalesce("next_date", alert_date)
    )
    prev_closes = (
        prices.select("ticker", alert_date)
        .distinct()
        .join(closes, "ticker")
        .filter(is_effective)
    )
    close = col("close_price")
    prev_close = col("reference_close")
    is_up = close >= prev_close * (1 + move)
    is_down = close <= prev_close * (1 - move)
    extreme = when(col("direction") == "up", F.max(close)).otherwise(F.min(close))
    return (
        prices.join(prev_closes, ["ticker", "alert_date"])
        .withColumn("direction", when(is_up, "up").when(is_down, "down"))
        .dropna(subset="direction")
        .groupBy(*ALERTS.keys, "reference_close")
        .agg(F.min("first_time").alias("first_time"), extreme.alias("extreme_close"))
    )


def _merge_alert(stored: Column, new: Column) -> Column:
    closes = (stored["extreme_close"], new["extreme_close"])
    extreme = when(new["direction"] == "up", greatest(*closes)).otherwise(
        least(*closes)
    )
    first_time = least(stored["first_time"], new["first_time"])
    return new.withField("first_time", first_time).withField("extreme_close", extreme)


def start_price_alerts(
    spark: SparkSession, config: StreamConfig, move: Decimal = Decimal("0.03")
) -> StreamingQuery:
    """Record when a price first deviates from the previous close by at least the fraction ``move``.

    There is one alert per ticker, date and direction. Daily closes are loaded once at startup.
    """
    closes = materialize(_read_reference_closes(spark, config.data_dir))

    def upsert_alerts(table: VersionedTable, responses: DataFrame) -> None:
        bars = polled_bars(
            _filter_successful_responses(responses).select("ticker", "body")
        )
        # Deduplicate across polls: only each price's earliest time per ticker and date matters.
        prices = (
            bars.filter(history.all_positive("close_price"))
            .groupBy(
                "ticker",
                col("bar_time").cast("date").alias("alert_date"),
                "close_price",
            )
            .agg(F.min("bar_time").alias("first_time"))
        )
        with cached(prices):
            min_date = lit(prices.agg(F.min("alert_date")).first()[0])
            effective_closes = closes.filter(
                col("next_date").isNull() | (col("next_date") >= min_date)
            )
            table.merge(
                _detect_price_alerts(prices, effective_closes, move), _merge_alert
            )

    return ALERTS.feed(
        config.landed(spark, "intraday_responses"), config, upsert_alerts
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landed polls and return the alerts at the default 3% threshold."""
    return ALERTS.replay(spark, data_dir, start_price_alerts)
