"""Streaming views of news sentiment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, row_number
from pyspark.sql.streaming import StreamingQuery

from stockflow.config import StreamConfig
from stockflow.feeds import news
from stockflow.feeds.mentions import aggregate_daily_sentiment, score_mentions
from stockflow.feeds.responses import status_200
from stockflow.operators.latest import deduplicate_stream
from stockflow.sinks.streams import run_streams, write_stream
from stockflow.sinks.table import VersionedTable
from stockflow.sources.folders import read_files
from stockflow.streaming.live_table import LiveTable

COUNTS = LiveTable(
    "sentiment_counts",
    "ticker string, news_date date, mentions bigint, bullish bigint, bearish bigint, "
    "neutral bigint, last_loaded_at timestamp_ntz",
    keys=("ticker", "news_date"),
)
LEADERBOARD = LiveTable(
    "leaderboard",
    "position int, ticker string, mentions bigint, score double, last_news_date date",
)

_MENTIONS_NAME = "mentions"
_MENTION_SCHEMA = (
    "url string, ticker string, published_at timestamp_ntz, sentiment string"
)


def start_sentiment_counts(spark: SparkSession, config: StreamConfig) -> StreamingQuery:
    """Start streaming daily mention counts, upserting only the keys updated in each micro-batch."""
    counts = aggregate_daily_sentiment(config.landed(spark, "news_sentiment")).drop(
        "scored", "points"
    )
    return COUNTS.feed(counts, config, VersionedTable.upsert, "update")


def stream_sentiment_counts_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full sentiment store and return the daily sentiment counts."""
    return COUNTS.replay(spark, data_dir, start_sentiment_counts)


def start_leaderboard(
    spark: SparkSession, config: StreamConfig, length: int = 50
) -> StreamingQuery:
    """Start a stream that overwrites the top tickers by mention count after each micro-batch."""
    totals = (
        score_mentions(config.landed(spark, "news_sentiment"))
        .groupBy("ticker")
        .agg(
            count("*").alias("mentions"),
            avg("score").alias("score"),
            F.max("news_date").alias("last_news_date"),
        )
    )

    def write_leaderboard(table: VersionedTable, batch_df: DataFrame) -> None:
        order = (desc("mentions"), "ticker")
        top_df = batch_df.orderBy(*order).limit(length)
        table.replace(
            top_df.withColumn("position", row_number().over(Window.orderBy(*order)))
        )

    return LEADERBOARD.feed(totals, config, write_leaderboard, "complete")


def stream_leaderboard_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full sentiment store and return the leaderboard."""
    return LEADERBOARD.replay(spark, data_dir, start_leaderboard)


def start_new_mentions(spark: SparkSession, config: StreamConfig) -> StreamingQuery:
    """Start a stream that appends sentiment per article and ticker, deduplicated across fetches."""
    responses = config.landed(spark, "news_responses").filter(status_200())
    mentions = news.items(news.parse_articles_with_url(responses))
    valid_df = mentions.select("url", "ticker", "published_at", "sentiment").dropna()
    deduplicated_df = deduplicate_stream(valid_df, valid_df.columns)
    path = f"{config.output}/{_MENTIONS_NAME}"
    checkpoint = config.checkpoint_of(_MENTIONS_NAME)
    return write_stream(
        deduplicated_df, path, checkpoint, "parquet", trigger=config.trigger()
    )


def read_new_mentions(spark: SparkSession, config: StreamConfig) -> DataFrame:
    """Read the deduplicated mentions written so far."""
    return read_files(
        spark, f"{config.output}/{_MENTIONS_NAME}", "parquet", _MENTION_SCHEMA
    )


def stream_new_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landed news and return the deduplicated mentions."""
    config = StreamConfig.replay(spark, data_dir)
    run_streams(lambda: start_new_mentions(spark, config))
    return read_new_mentions(spark, config)
