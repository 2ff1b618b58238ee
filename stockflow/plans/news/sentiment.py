"""News volume and sentiment per ticker."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    try_divide,
    unix_date,
)

from stockflow.feeds import news
from stockflow.feeds.mentions import aggregate_daily_sentiment
from stockflow.feeds.movers import rankings, with_payload
from stockflow.feeds.responses import get_latest_responses, no_error_status
from stockflow.functions.sentiment import label_score
from stockflow.schemas import RUN_KEYS
from stockflow.sources.tables import read_table


def sentiment_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's daily mentions by sentiment, with daily and rolling 7-day mean scores."""
    week_window = (
        Window.partitionBy("ticker").orderBy(unix_date("news_date")).rangeBetween(-6, 0)
    )
    return aggregate_daily_sentiment(
        read_table(spark, data_dir, "news_sentiment")
    ).select(
        "ticker",
        "news_date",
        "mentions",
        "bearish",
        "neutral",
        "bullish",
        (col("mentions") - col("scored")).alias("unscored"),
        try_divide("points", "scored").alias("score"),
        try_divide(
            F.sum("points").over(week_window), F.sum("scored").over(week_window)
        ).alias("score_7d"),
    )


def movers_news_sentiment(
    spark: SparkSession, data_dir: str, days: int = 3
) -> DataFrame:
    """Return each day's top movers with their article counts for the preceding ``days`` days.

    Both sides are aggregated by date and ticker (movers also by category) before the join.
    """
    latest_responses = get_latest_responses(
        read_table(spark, data_dir, "movers_responses"), RUN_KEYS
    )
    payloads = with_payload(latest_responses.filter(no_error_status()))
    movers = (
        rankings(payloads)
        .withColumn("ticker", explode(array_distinct("items.ticker")))
        .dropna(subset="ticker")
        .groupBy("run_date", "category", "ticker")
        .agg(count("*").alias("boards"))
    )

    score = label_score(col("sentiment"))
    published_date = col("published")
    min_max_aggs = [F.max("best").alias("best"), F.min("worst").alias("worst")]
    article_counts = (
        news.items(news.parse_articles_with_url(news.read_news(spark, data_dir)))
        .withColumns({"best": score, "worst": score})
        .groupBy("url", "ticker", col("published_at").cast("date").alias("published"))
        .agg(*min_max_aggs)
        .withColumn(
            "run_date",
            explode(array(*(published_date + n for n in range(1, days + 1)))),
        )
        .groupBy("url", "ticker", "run_date")
        .agg(*min_max_aggs)
        .groupBy("run_date", "ticker")
        .agg(
            count("*").alias("articles"),
            count_if(col("best") > 0).alias("bullish"),
            count_if(col("worst") < 0).alias("bearish"),
        )
    )
    count_columns = ["articles", "bullish", "bearish"]
    movers_with_counts = movers.join(article_counts, ["run_date", "ticker"], "left")
    return movers_with_counts.fillna(0, count_columns).select(
        *movers.columns, *count_columns
    )
