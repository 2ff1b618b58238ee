"""Per-ticker summary table for the dashboard."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    desc,
    first,
    lit,
    max_by,
    row_number,
    try_divide,
    when,
)

from stockflow.feeds.history import daily_closes
from stockflow.feeds.mentions import aggregate_daily_sentiment
from stockflow.sinks.table import publish
from stockflow.sources.tables import read_table
from stockflow.workspace import scratch_dir

_YEAR_DAYS = 365
_VOLUME_LOOKBACK_BARS = 20
_NEWS_LOOKBACK_DAYS = 7


def _get_latest_prices(closes: DataFrame) -> DataFrame:
    latest_first_window = Window.partitionBy("ticker").orderBy(desc("bar_date"))
    closes_with_age = closes.withColumns(
        {
            "days_old": datediff(
                first("bar_date").over(latest_first_window), "bar_date"
            ),
            "bars_old": row_number().over(latest_first_window) - 1,
        }
    )
    trailing_year_close = when(col("days_old") < _YEAR_DAYS, col("close_price"))
    return closes_with_age.groupBy("ticker").agg(
        F.max("bar_date").alias("as_of"),
        max_by("close_price", "bar_date").alias("close_price"),
        max_by("daily_return", "bar_date").alias("day_return"),
        F.max(trailing_year_close).alias("year_high"),
        F.min(trailing_year_close).alias("year_low"),
        avg(when(col("bars_old") < _VOLUME_LOOKBACK_BARS, col("volume"))).alias(
            "average_volume"
        ),
    )


def build_dashboard(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with each ticker's latest price, range, volume and sentiment.

    Lookback windows end on each ticker's own last session, so halted tickers still get
    meaningful values.
    """
    prices = _get_latest_prices(daily_closes(spark, data_dir))
    sentiment = aggregate_daily_sentiment(read_table(spark, data_dir, "news_sentiment"))
    sentiment = sentiment.withColumnRenamed("ticker", "about")
    is_recent = datediff("as_of", "news_date").between(0, _NEWS_LOOKBACK_DAYS - 1)
    summary = (
        prices.join(sentiment, (col("ticker") == col("about")) & is_recent, "left")
        .groupBy(*prices.columns)
        .agg(
            coalesce(F.sum("mentions"), lit(0)).alias("mentions"),
            try_divide(F.sum("points"), F.sum("scored")).alias("sentiment_score"),
        )
    )
    return publish(summary, path)


def ticker_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table in a scratch directory and return it."""
    return build_dashboard(spark, data_dir, scratch_dir(spark, "dashboard"))
