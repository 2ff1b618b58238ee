"""Scoring and aggregation for the sentiment table, which has one row per fetched ticker mention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from stockflow.functions.sentiment import label_score


def score_mentions(mentions: DataFrame) -> DataFrame:
    """Drop mentions with a null ticker and add a ``score`` derived from the sentiment label."""
    valid_mentions = mentions.filter(col("ticker").isNotNull())
    return valid_mentions.withColumn("score", label_score(col("sentiment")))


def aggregate_daily_sentiment(mentions: DataFrame) -> DataFrame:
    """Count mentions per ticker and ``news_date``; ``points / scored`` is the mean score.

    Partial aggregation reduces the data before the shuffle, even for heavily skewed tickers.
    """
    score = col("score")
    return (
        score_mentions(mentions)
        .groupBy("ticker", "news_date")
        .agg(
            count("*").alias("mentions"),
            count_if(score < 0).alias("bearish"),
            count_if(score == 0).alias("neutral"),
            count_if(score > 0).alias("bullish"),
            count(score).alias("scored"),
            F.sum(score).alias("points"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
