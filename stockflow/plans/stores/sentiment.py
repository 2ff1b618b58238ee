"""Extract and load sentiment rows from landed news responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from stockflow.feeds import news
from stockflow.feeds.responses import filter_successful_responses
from stockflow.schemas import TABLE_SCHEMAS
from stockflow.sinks.streams import process_available_input
from stockflow.sinks.table import VersionedTable
from stockflow.sources.tables import read_table, stream_table
from stockflow.workspace import materialize, scratch_dir


def sentiment_store(spark: SparkSession, path: str) -> VersionedTable:
    """Return the append-only sentiment table. ``fetch_id`` identifies a row's source response."""
    return VersionedTable(
        spark, path, f"{TABLE_SCHEMAS['news_sentiment']}, fetch_id bigint"
    )


def extract_sentiment_rows(responses: DataFrame) -> DataFrame:
    """Flatten each response's mentions into sentiment rows, stopping at the first invalid entry."""
    rows = inline(news.extract_rows_until_invalid(news.feed("time_published"))["rows"])
    return responses.select(rows, col("fetched_at").alias("loaded_at"), "fetch_id")


def append_responses(table: VersionedTable, responses: DataFrame) -> None:
    """Append rows only from responses that aren't loaded yet, so retries are idempotent.

    The lookup is limited to the incoming id range, so Parquet statistics can skip older files.
    """
    min_id, max_id = responses.agg(F.min("fetch_id"), F.max("fetch_id")).first()
    if min_id is not None:
        loaded = (
            table.read()
            .select("fetch_id")
            .filter(col("fetch_id").between(min_id, max_id))
        )
        new_responses = responses.join(
            materialize(loaded.distinct()), "fetch_id", "left_anti"
        )
        table.append(extract_sentiment_rows(new_responses))


def append_sentiment(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Append landed news to the table at ``path``, seeded from ``news_sentiment`` if new.

    A checkpoint under ``path`` tracks the processed files so they aren't read again.
    """
    table = sentiment_store(spark, path)
    if not table.exists():
        historical_rows = read_table(spark, data_dir, "news_sentiment")
        table.replace(historical_rows.withColumn("fetch_id", lit(None).cast("bigint")))
    process_available_input(
        stream_table(spark, data_dir, "news_responses"),
        lambda df: append_responses(
            table, filter_successful_responses(df, "news_responses")
        ),
        f"{path}/_checkpoint",
    )
    return table.read().drop("fetch_id")


def sentiment_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed news and return the sentiment table. Rows are not deduplicated."""
    return append_sentiment(spark, data_dir, scratch_dir(spark, "sentiment"))


def news_flatten_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid mention in the landed news, including those after an invalid feed entry.

    The live job stops at a feed's first invalid entry; this backfills the rest without a shuffle.
    """
    mentions = news.items(news.articles(news.read_news(spark, data_dir)))
    return mentions.dropna(subset=["published_at", "ticker", "sentiment"]).select(
        "fetch_id",
        "article_pos",
        "item_pos",
        "ticker",
        col("published_at").cast("date").cast("string").alias("timestamp"),
        "sentiment",
    )
