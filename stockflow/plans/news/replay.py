"""Point-in-time replay of historical messages against previously fetched news."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    flatten,
    get,
    lit,
)

from stockflow.feeds import news
from stockflow.feeds.messages import read_deduplicated_messages, decode_valid_messages
from stockflow.operators.columns import with_columns_computed_once
from stockflow.operators.ordered import asof_join
from stockflow.workspace import materialize_all


def _summarize_responses(responses: DataFrame) -> DataFrame:
    """Reduce each response to its article count and the requested ticker's first sentiment label."""

    def is_labelled_ticker_match(item: Column) -> Column:
        return (item["ticker"] == col("ticker")) & item[
            "ticker_sentiment_label"
        ].isNotNull()

    matching_items = F.filter(
        flatten(array_compact("feed.ticker_sentiment")), is_labelled_ticker_match
    )
    return with_columns_computed_once(responses, feed=news.feed()).select(
        "ticker",
        "fetch_id",
        "fetched_at",
        coalesce(array_size("feed"), lit(0)).alias("articles"),
        get(matching_items, 0)["ticker_sentiment_label"].alias("sentiment"),
    )


def news_replay_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid message to the latest successful news response at or before its timestamp.

    Payloads are summarised before the join to avoid shuffling or reparsing response bodies.
    """
    messages, response_summaries = materialize_all(
        decode_valid_messages(read_deduplicated_messages(spark, data_dir)),
        _summarize_responses(news.read_news(spark, data_dir)),
    )
    return asof_join(
        messages,
        response_summaries,
        ["ticker"],
        "msg_time",
        "fetched_at",
        tie_break="fetch_id",
    ).drop("msg_time")
