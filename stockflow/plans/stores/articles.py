"""Deduplicate news articles across fetches, keeping the latest version of each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, struct

from stockflow.feeds import news
from stockflow.sinks.table import publish
from stockflow.workspace import scratch_dir


def build_article_records(responses: DataFrame) -> DataFrame:
    """Return each article's latest version, first and last fetch times, and fetch count."""
    versions = news.parse_articles_with_url(
        responses, "title", "source", "overall_sentiment_label"
    )
    record = struct(
        "title",
        "source",
        col("overall_sentiment_label").alias("sentiment"),
        "published_at",
        news.mentioned_tickers().alias("tickers"),
    )
    articles = versions.groupBy("url").agg(
        max_by(record, news.article_version_order()).alias("current"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        count_if("first_in_feed").alias("fetches"),
    )
    return articles.select("url", "current.*", "first_seen", "last_seen", "fetches")


def build_article_table(responses: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with each article's latest version and fetch history."""
    return publish(build_article_records(responses), path)


def news_article_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the article table from all landed news and return it."""
    return build_article_table(
        news.read_news(spark, data_dir), scratch_dir(spark, "articles")
    )
