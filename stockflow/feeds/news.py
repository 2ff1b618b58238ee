"""Parse news payloads: feeds of articles, each with one sentiment item per mentioned ticker."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from stockflow.feeds.responses import read_successful, status_200
from stockflow.functions.binding import bind
from stockflow.functions.json import parse_object
from stockflow.functions.typed import compact_time
from stockflow.operators.columns import with_columns_computed_once
from stockflow.operators.latest import latest_per_key

_TICKER_SENTIMENT_SCHEMA = (
    "ticker_sentiment array<struct<ticker string, ticker_sentiment_label string>>"
)
SENTIMENT_ROWS_SCHEMA = "array<struct<ticker string, news_date date, sentiment string>>"


def read_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the news responses with HTTP status 200."""
    return read_successful(spark, data_dir, "news_responses")


def feed(*text_fields: str) -> Column:
    """Parse the articles in ``body``, keeping only their sentiment items and ``text_fields``.

    Returns null unless the body is a valid JSON object with a ``feed`` array.
    """
    fields = ", ".join(
        [*(f"{name} string" for name in text_fields), _TICKER_SENTIMENT_SCHEMA]
    )
    return parse_object(col("body"), f"feed array<struct<{fields}>>")["feed"]


def response_error_reason(articles: Column) -> Column:
    """Return ``bad_status`` or ``no_feed`` for an unusable response, otherwise null."""
    return when(~status_200(), "bad_status").when(articles.isNull(), "no_feed")


def _explode_articles(parsed: DataFrame, *extra_cols: Column) -> DataFrame:
    exploded = parsed.select("*", posexplode("feed").alias("index", "article"))
    articles_df = exploded.select(
        "fetch_id",
        "fetched_at",
        (col("index") + 1).alias("article_pos"),
        "article.*",
        *extra_cols,
    )
    timestamped = with_columns_computed_once(
        articles_df, published_at=compact_time(col("time_published"))
    )
    return timestamped.drop("time_published")


def articles(responses: DataFrame, *text_fields: str) -> DataFrame:
    """Explode responses into one row per article occurrence, including duplicates.

    Columns: ``fetch_id``, ``fetched_at``, ``article_pos`` (1-based), ``published_at`` (null if not
    a valid timestamp), the ``ticker_sentiment`` items, and the requested ``text_fields``.
    """
    return _explode_articles(
        with_columns_computed_once(responses, feed=feed("time_published", *text_fields))
    )


def parse_articles_with_url(responses: DataFrame, *text_fields: str) -> DataFrame:
    """Return the :func:`articles` that have a ``url``, which identifies an article across fetches.

    ``first_in_feed`` is false when the URL appears earlier in the same response.
    """
    parsed = with_columns_computed_once(
        responses, feed=feed("time_published", "url", *text_fields)
    )
    is_first = array_position("urls", col("article.url")) == col("index") + 1
    articles_df = _explode_articles(
        parsed.withColumn("urls", col("feed.url")), is_first.alias("first_in_feed")
    )
    return articles_df.filter(col("url").isNotNull())


def article_version_order() -> Column:
    """Return a sort key that is highest for an article's first occurrence in its latest fetch."""
    return struct("fetched_at", "fetch_id", -col("article_pos"))


def get_latest_articles(responses: DataFrame, *text_fields: str) -> DataFrame:
    """Return the latest version of each article, deduplicated by ``url``."""
    return latest_per_key(
        parse_articles_with_url(responses, *text_fields),
        ["url"],
        article_version_order(),
    )


def mentioned_tickers() -> Column:
    """Return an article's distinct tickers in ascending order, or an empty array if it has none."""
    tickers = array_compact(coalesce("ticker_sentiment.ticker", array()))
    return sort_array(array_distinct(tickers))


def items(articles_df: DataFrame) -> DataFrame:
    """Explode sentiment items into rows of ``item_pos`` (1-based), ``ticker`` and ``sentiment``."""
    passthrough_cols = [
        name for name in articles_df.columns if name != "ticker_sentiment"
    ]
    return articles_df.select(
        *passthrough_cols, posexplode("ticker_sentiment").alias("index", "item")
    ).select(
        *passthrough_cols,
        (col("index") + 1).alias("item_pos"),
        col("item.ticker").alias("ticker"),
        col("item.ticker_sentiment_label").alias("sentiment"),
    )


def extract_rows_until_invalid(articles: Column) -> Column:
    """Extract sentiment rows in feed order, stopping at the first invalid entry.

    An entry is invalid if it has a bad timestamp, no item array or no label. Returns a struct of
    the ``rows`` before that point and a ``cut_short`` flag that is true if the feed was truncated.
    ``articles`` must be a :func:`feed` column that includes ``time_published``.
    """
    sentinel = array(lit(None)).cast(SENTIMENT_ROWS_SCHEMA)

    def extract_article_rows(article: Column) -> Column:
        def build_item_rows(news_date: Column) -> Column:
            def build_row(item: Column) -> Column:
                label = item["ticker_sentiment_label"]
                return when(label.isNotNull(), struct(item["ticker"], news_date, label))

            rows = transform(article["ticker_sentiment"], build_row).cast(
                SENTIMENT_ROWS_SCHEMA
            )
            return coalesce(when(news_date.isNotNull(), rows), sentinel)

        return bind(
            compact_time(article["time_published"]).cast("date"), build_item_rows
        )

    def truncate_at_first_null(entries: Column) -> Column:
        first_null_pos = array_position(transform(entries, isnull), True).cast("int")
        return bind(
            first_null_pos,
            lambda pos: struct(
                F.slice(entries, 1, pos - 1).alias("rows"),
                (pos < array_size(entries)).alias("cut_short"),
            ),
        )

    # Each invalid entry becomes a null, and a trailing null sentinel marks the end of the feed.
    return bind(
        concat(flatten(transform(articles, extract_article_rows)), sentinel),
        truncate_at_first_null,
    )
