"""Single-pass estimates from mergeable sketches, with shuffle size independent of cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode_outer,
    trunc,
    when,
    xxhash64,
)

from stockflow.feeds import news
from stockflow.sources.tables import read_table

# 2 ** 14 HyperLogLog registers give a standard error below one percent.
_REGISTER_BITS = 14

# A ticker is trending if it has at least 1% of a week's mentions. Tracking this many tickers keeps
# the error below 0.1%, so a 0.75% threshold includes every trending ticker and none below 0.5%.
_TRACKED_TICKERS = 3_000
_MIN_REPORTED_SHARE = 0.0075


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and estimate distinct articles and tickers, per fetch date and for ``all``.

    The total is the union of the daily sketches, so the payloads are parsed only once.
    """
    deliveries = news.parse_articles_with_url(news.read_news(spark, data_dir))
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    mentions = deliveries.select(
        col("fetched_at").cast("date").alias("day"),
        xxhash64("url").alias("article"),
        posexplode_outer("ticker_sentiment.ticker").alias("index", "ticker"),
    )
    first_row_article_hash = when(coalesce("index", lit(0)) == 0, col("article"))
    ticker_hash = when(col("ticker").isNotNull(), xxhash64("ticker"))
    daily_sketches = mentions.groupBy("day").agg(
        count(first_row_article_hash).alias("deliveries"),
        hll_sketch_agg(first_row_article_hash, _REGISTER_BITS).alias("articles"),
        hll_sketch_agg(ticker_hash, _REGISTER_BITS).alias("tickers"),
    )
    period_labels = array(col("day").cast("string"), lit("all"))
    period_sketches = daily_sketches.withColumn("period", explode(period_labels))
    default_total_row = spark.sql("SELECT 'all' AS period, 0L AS deliveries")
    return (
        period_sketches.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            hll_sketch_estimate(hll_union_agg("articles")).alias("distinct_articles"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("distinct_tickers"),
        )
    )


def approx_trending_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each week's most mentioned tickers using a frequent-items sketch per week."""
    k = int(1 / _MIN_REPORTED_SHARE) + 1
    top_tickers = call_function(
        "approx_top_k", col("ticker"), lit(k), lit(_TRACKED_TICKERS)
    )
    weekly_counts = (
        read_table(spark, data_dir, "news_sentiment")
        .filter(col("ticker").isNotNull())
        .groupBy(trunc("news_date", "week").alias("week_start"))
        .agg(count("*").alias("week_mentions"), top_tickers.alias("leaders"))
    )
    return (
        weekly_counts.select("*", inline("leaders").alias("ticker", "mentions"))
        .filter(col("mentions") >= _MIN_REPORTED_SHARE * col("week_mentions"))
        .select("week_start", "ticker", "week_mentions", "mentions")
    )
