"""Price reactions to news events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    trunc,
    unix_date,
    when,
)

from stockflow.feeds import history, news
from stockflow.functions.clock import HOUR, MINUTE, duration
from stockflow.functions.prices import relative_change
from stockflow.functions.sentiment import LABELS
from stockflow.operators.median import exact_medians_by_period
from stockflow.operators.ordered import asof_join
from stockflow.sources.tables import read_table
from stockflow.workspace import materialize


def sentiment_next_day_return(
    spark: SparkSession, data_dir: str, max_days: int = 5
) -> DataFrame:
    """Aggregate returns in each ticker's first session after news, by month and sentiment label.

    Each bar is exploded into the dates since the previous bar, up to ``max_days``, which turns
    the next-session lookup into an equi-join.
    """
    bar_date = col("bar_date")
    first_date = greatest(
        lag(bar_date).over(history.ticker_date_window()), bar_date - max_days
    )
    next_session_returns = (
        history.daily_closes(spark, data_dir)
        .withColumn("dates", datediff(bar_date, first_date))
        .filter(col("previous_close").isNotNull())
        .withColumn("back", explode(sequence(lit(1), "dates")))
        .select("ticker", date_sub(bar_date, "back").alias("news_date"), "daily_return")
    )
    labelled_mentions = read_table(spark, data_dir, "news_sentiment").filter(
        col("sentiment").isin(*LABELS)
    )
    events = materialize(
        labelled_mentions.select("ticker", "news_date", "sentiment")
        .distinct()
        .join(next_session_returns, ["ticker", "news_date"])
        .select(trunc("news_date", "month").alias("month"), "sentiment", "daily_return")
    )

    group_keys = ["month", "sentiment"]
    return_stats = events.groupBy(*group_keys).agg(
        count("*").alias("events"),
        avg("daily_return").alias("mean_return"),
        avg((col("daily_return") > 0).cast("int")).alias("up_share"),
    )
    return return_stats.join(
        exact_medians_by_period(events, group_keys, "daily_return"), group_keys
    ).select(
        *group_keys,
        "events",
        "mean_return",
        col("median").alias("median_return"),
        "up_share"
    )


def _to_epoch_day(timestamp: Column) -> Column:
    return unix_date(timestamp.cast("date"))


def news_price_reaction(
    spark: SparkSession, data_dir: str, minutes_after: int = 30, hours_before: int = 24
) -> DataFrame:
    """Compute each mentioned ticker's price change around an article's publication.

    Compares the last close in the preceding ``hours_before`` with the last close in the following
    ``minutes_after``. Both come from a single as-of join with two lookup times per mention. Bars
    are filtered to the days around a mention before the join.
    """
    event_keys = ["url", "ticker", "published_at"]
    mentions = news.items(news.parse_articles_with_url(news.read_news(spark, data_dir)))
    events = materialize(mentions.select(*event_keys).dropna().distinct())
    published_at = col("published_at")
    lookup_time = col("moment")
    bar_end = col("bar_end")
    window_start = published_at - duration(hours_before * HOUR)
    window_end = published_at + duration(minutes_after * MINUTE)

    event_days = explode(
        sequence(_to_epoch_day(window_start), _to_epoch_day(window_end))
    ).alias("day")
    closes = materialize(
        history.minute_bars(spark, data_dir)
        .filter(history.all_positive("close_price"))
        .select(
            "ticker",
            (col("bar_time") + duration(MINUTE)).alias("bar_end"),
            "close_price",
        )
        .withColumn("day", _to_epoch_day(bar_end))
        .join(
            events.select("ticker", event_days).distinct(),
            ["ticker", "day"],
            "left_semi",
        )
        .drop("day")
    )
    lookups = events.withColumn("moment", explode(array(published_at, window_end)))
    event_prices = asof_join(lookups, closes, ["ticker"], "moment", "bar_end")

    def max_close_if(condition: Column) -> Column:
        return F.max(when(condition, col("close_price")))

    return (
        event_prices.groupBy(*event_keys)
        .agg(
            max_close_if(
                (lookup_time == published_at) & (bar_end >= window_start)
            ).alias("price_before"),
            max_close_if(bar_end > published_at).alias("price_after"),
        )
        .dropna(subset="price_before")
        .withColumn(
            "reaction", relative_change(col("price_after"), col("price_before"))
        )
    )
