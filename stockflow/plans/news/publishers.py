"""Publisher metrics, fetch latency and article revision history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, avg, col, count

from stockflow.feeds import news
from stockflow.functions.clock import millis_between
from stockflow.functions.sentiment import label_score
from stockflow.plans.stores.articles import build_article_records
from stockflow.workspace import materialize


def news_source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each publisher's article count and mean sentiment, ticker count and fetch latency.

    ``prompt_share`` is the fraction of dated articles first fetched within an hour of publication.
    """
    score = label_score(col("sentiment"))
    delay_minutes = millis_between(col("published_at"), col("first_seen")) / 60_000
    articles = build_article_records(news.read_news(spark, data_dir)).dropna(
        subset="source"
    )
    return articles.groupBy("source").agg(
        count("*").alias("articles"),
        count(score).alias("labelled"),
        avg(score).alias("mean_score"),
        avg(array_size("tickers")).alias("mean_tickers"),
        avg(delay_minutes).alias("mean_delay_minutes"),
        avg((delay_minutes <= 60).cast("int")).alias("prompt_share"),
    )


def article_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of articles whose title or label changed, with their delivery times.

    Using only an article's latest version in a backtest would introduce look-ahead bias.
    """
    label_column = "overall_sentiment_label"
    deliveries = news.articles(
        news.read_news(spark, data_dir), "url", "title", label_column
    )
    versions = materialize(
        deliveries.dropna(subset="url")
        .groupBy("url", "title", col(label_column).alias("sentiment"))
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("deliveries"),
        )
    )
    edited_urls = materialize(versions.groupBy("url").count().filter(col("count") > 1))
    return versions.join(edited_urls, "url", "left_semi")
