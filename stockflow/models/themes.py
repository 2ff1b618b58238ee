"""Discover recurring news themes by clustering articles on their distinctive terms."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    log,
    pmod,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from stockflow.feeds import news
from stockflow.functions.text import terms
from stockflow.models.clustering import fit_best_kmeans
from stockflow.operators.latest import top_n_per_key
from stockflow.workspace import materialize

NUM_THEMES = 24
NO_THEME = "(no words)"

# Number of hash buckets for terms, which bounds the dimensionality of the centroids.
_NUM_FEATURES = 1 << 14

# Terms at this document frequency get half weight; rarer terms seldom indicate a recurring theme.
_RECURRING_DOC_FREQUENCY = 0.02

# Minimum cosine similarity between centroids for merging clusters into one theme.
_THEME_MERGE_THRESHOLD = 0.6

_WORDS_PER_THEME_NAME = 4


def _compute_term_weights(articles: DataFrame, num_articles: int) -> DataFrame:
    """Return each ``term`` with its document frequency (``share``) and a nonzero ``weight``.

    Terms are downweighted if they are very common, rare or specific to one company.
    """
    # Append a null ticker so the same aggregation also yields each term's total article count.
    ticker = explode(array_append("tickers", lit(None).cast("string"))).alias("ticker")
    occurrences = articles.select(explode("terms").alias("term"), "tickers").select(
        "term", ticker
    )
    doc_count = F.max("count")
    max_ticker_count = F.max(when(col("ticker").isNotNull(), col("count")).otherwise(0))
    idf_weight = sqrt(log((num_articles + 1) / doc_count))
    recurrence_weight = doc_count / (
        doc_count + _RECURRING_DOC_FREQUENCY * num_articles + 1
    )
    generality_weight = 1 - 0.9 * (max_ticker_count / doc_count) ** 2
    weight = (idf_weight * recurrence_weight * generality_weight).alias("weight")
    ticker_counts = occurrences.groupBy("term", "ticker").count()
    return ticker_counts.groupBy("term").agg(
        (doc_count / num_articles).alias("share"), weight
    )


def _vectorize_articles(articles: DataFrame, weights: DataFrame) -> DataFrame:
    """Add a ``features`` column with each article's L2-normalized, weighted term vector."""
    # HashingTF matches Spark SQL's hash for numbers but not strings, so hash terms to longs first.
    feature_index = pmod(F.hash(xxhash64("term")), _NUM_FEATURES)
    mean_weight = F.sum(col("weight") * col("share")) / F.sum("share")
    scale = np.zeros(_NUM_FEATURES)
    for index, weight in weights.groupBy(feature_index).agg(mean_weight).collect():
        scale[index] = weight
    stages = [
        HashingTF(numFeatures=_NUM_FEATURES, inputCol="codes", outputCol="counts"),
        ElementwiseProduct(
            scalingVec=Vectors.dense(scale), inputCol="counts", outputCol="scaled"
        ),
        Normalizer(inputCol="scaled", outputCol="features"),
    ]
    vectors = articles.withColumn(
        "codes", transform("terms", lambda term: xxhash64(term))
    )
    for stage in stages:
        vectors = stage.transform(vectors)
    return vectors


def _merge_similar_clusters(centroids: np.ndarray, sizes: list[int]) -> list[int]:
    """Return a theme id per cluster, merging clusters into larger ones by cosine similarity."""
    unit_centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    representatives, theme_by_cluster = [], {}
    for cluster in np.argsort(sizes, kind="stable")[::-1].tolist():
        similarities = unit_centroids[representatives] @ unit_centroids[cluster]
        if not representatives or similarities.max() < _THEME_MERGE_THRESHOLD:
            theme_by_cluster[cluster] = len(representatives)
            representatives.append(cluster)
        else:
            theme_by_cluster[cluster] = int(similarities.argmax())
    return [theme_by_cluster[cluster] for cluster in range(len(sizes))]


def _build_theme_names(clustered: DataFrame, weights: DataFrame) -> DataFrame:
    """Build a ``theme`` name for each ``theme_id`` from its most distinctive terms."""
    sizes = broadcast(clustered.groupBy("theme_id").agg(count("*").alias("size")))
    strength = col("weight") * (col("count") / col("size") - col("share") / 2)
    scored = (
        clustered.select("theme_id", explode("terms").alias("term"))
        .groupBy("theme_id", "term")
        .count()
        .join(weights, "term")
        .join(sizes, "theme_id")
        .withColumn("strength", strength)
    )
    top_terms = top_n_per_key(
        scored, ["theme_id"], _WORDS_PER_THEME_NAME, desc("strength"), "term"
    )
    words = sort_array(collect_list(struct("position", "strength", "term"))).alias(
        "words"
    )
    keywords = F.filter(
        "words", lambda word: word.strength >= col("words")[0].strength / 2
    )
    name = array_join(keywords["term"], " ").alias("theme")
    return top_terms.groupBy("theme_id").agg(words).select("theme_id", name)


def assign_themes(articles: DataFrame, themes: int = NUM_THEMES) -> DataFrame:
    """Return each article's ``url`` and ``tickers`` with its ``theme_id`` and ``theme`` name.

    Runs k-means on normalized term vectors, which suits texts too short for a topic mixture model.
    Similar clusters are merged, so ``themes`` is an upper bound on the number of themes. Articles
    containing only stop words get a null id and the theme ``(no words)``.
    """
    tokenized = articles.select(
        "url",
        news.mentioned_tickers().alias("tickers"),
        array_distinct(terms(concat_ws(" ", "title", "summary"))).alias("words"),
    )
    remover = StopWordsRemover(inputCol="words", outputCol="terms")
    tokenized = materialize(remover.transform(tokenized).drop("words"))
    has_terms = size("terms") > 0
    no_theme = {"theme_id": lit(None).cast("int"), "theme": lit(NO_THEME)}
    unassigned = tokenized.filter(~has_terms).drop("terms").withColumns(no_theme)
    tokenized = tokenized.filter(has_terms)
    if not (num_articles := tokenized.count()):
        return unassigned

    weights = materialize(_compute_term_weights(tokenized, num_articles))
    vectors = _vectorize_articles(tokenized, weights)
    # Spark's block solver fails if there are fewer distinct articles than clusters.
    model = fit_best_kmeans(
        vectors, KMeans(k=themes, maxIter=10, tol=0.01, solver="row")
    )
    centroids = np.array(model.clusterCenters())
    theme_ids = lit(
        _merge_similar_clusters(centroids, model.summary.clusterSizes[: len(centroids)])
    )
    clustered = model.transform(vectors).withColumn(
        "theme_id", theme_ids[col("prediction")]
    )
    clustered = materialize(clustered.select(*tokenized.columns, "theme_id"))
    assigned = clustered.join(
        broadcast(_build_theme_names(clustered, weights)), "theme_id"
    )
    return assigned.select(*unassigned.columns).unionByName(unassigned)


def news_theme_discovery(
    spark: SparkSession, data_dir: str, themes: int = NUM_THEMES
) -> DataFrame:
    """Return the article count, share of ticker coverage and rank for each ticker and theme."""
    articles = news.get_latest_articles(
        news.read_news(spark, data_dir), "title", "summary"
    )
    ticker_window = Window.partitionBy("ticker")
    rank_window = ticker_window.orderBy(desc("articles"), asc_nulls_last("theme_id"))
    return (
        assign_themes(articles, themes)
        .withColumn("ticker", explode("tickers"))
        .groupBy("ticker", "theme_id", "theme")
        .agg(count("*").alias("articles"))
        .withColumn("share", col("articles") / F.sum("articles").over(ticker_window))
        .withColumn("position", row_number().over(rank_window))
    )
