"""Co-occurrence graph of tickers mentioned in the same articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from stockflow.feeds import news
from stockflow.operators.cooccurrence import (
    count_neighbours,
    count_shared_groups,
    build_spanning_edges,
)
from stockflow.operators.graph import connected_components, pagerank
from stockflow.operators.skew import find_skewed_keys, salted_join
from stockflow.workspace import run_concurrently, materialize


def _read_article_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct article (``group``) and ticker (``item``) pairs across all deliveries."""
    mentions = news.items(news.parse_articles_with_url(news.read_news(spark, data_dir)))
    return materialize(
        mentions.select("url", "ticker").toDF("group", "item").dropna().distinct()
    )


def co_mention_pairs(
    spark: SparkSession, data_dir: str, min_articles: int = 2
) -> DataFrame:
    """Return ticker pairs sharing at least ``min_articles`` articles, with Jaccard index and lift."""
    mentions = _read_article_mentions(spark, data_dir)
    total_articles = mentions.select("group").distinct().count()
    article_counts = materialize(mentions.groupBy("item").count())
    pairs = count_shared_groups(mentions, min_articles).toDF(
        "ticker_a", "ticker_b", "together"
    )
    skewed_keys = find_skewed_keys(article_counts, ["item"], counted_in="count")
    for side in "ab":
        join_key = f"ticker_{side}"
        pairs = salted_join(
            pairs,
            article_counts.toDF(join_key, f"articles_{side}"),
            [join_key],
            hot=skewed_keys,
        )
    shared_count = col("together")
    count_a = col("articles_a")
    count_b = col("articles_b")
    return pairs.select(
        "ticker_a",
        "ticker_b",
        shared_count,
        count_a,
        count_b,
        (shared_count / (count_a + count_b - shared_count)).alias("jaccard"),
        (
            shared_count * float(total_articles) / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def co_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's neighbour count and weighted PageRank in the co-mention graph."""
    mentions = _read_article_mentions(spark, data_dir)
    neighbour_counts, scores = run_concurrently(
        spark,
        lambda: materialize(count_neighbours(mentions)),
        lambda: pagerank(mentions),
    )
    return neighbour_counts.join(scores, "item").toDF("ticker", "neighbours", "score")


def co_mention_groups(
    spark: SparkSession, data_dir: str, min_articles: int = 3
) -> DataFrame:
    """Find connected components of repeatedly co-mentioned tickers, labelled by minimum ticker."""
    mentions = _read_article_mentions(spark, data_dir)
    components = connected_components(build_spanning_edges(mentions, min_articles))
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("name"), count("*").alias("size")
    )
    labelled_nodes = salted_join(components, component_stats, ["component"])
    tickers = mentions.select(col("item").alias("node")).distinct()
    return tickers.join(labelled_nodes, "node", "left").select(
        col("node").alias("ticker"),
        coalesce("name", "node").alias("group_ticker"),
        coalesce("size", lit(1)).alias("group_size"),
    )
