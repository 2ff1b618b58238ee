"""Predict the provider's sentiment labels from article text."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    explode_outer,
    greatest,
    lit,
    log,
    struct,
    transform,
    when,
)

from stockflow.feeds import news
from stockflow.functions.sentiment import LABELS
from stockflow.functions.text import terms
from stockflow.models.evaluation import BacktestResult
from stockflow.operators.skew import salted_join
from stockflow.sources.tables import parse_date
from stockflow.workspace import materialize

# Pseudocount added to each term, split across labels by their priors. This limits the influence of
# rare terms, such as a small company's name.
_SMOOTHING_PSEUDOCOUNT = 5


def _build_examples(articles: DataFrame) -> DataFrame:
    """Extract each article's label and terms, treating title terms as separate features."""
    label = col("overall_sentiment_label")
    title_terms = transform(
        terms(col("title")), lambda term: concat(lit("title:"), term)
    )
    all_terms = concat(title_terms, terms(col("summary")))
    return articles.dropna(subset=["title", "published_at"]).select(
        "url",
        col("published_at").cast("date").alias("published"),
        when(label.isin(*LABELS), label).alias("label"),
        array_distinct(all_terms).alias("terms"),
    )


def _term_log_likelihood_ratios(labelled: DataFrame, priors: list[float]) -> DataFrame:
    """Return each ``term`` with its smoothed log-likelihood ratio per label as ``evidence``."""
    counts = [count_if(col("label") == label) for label in LABELS]
    posteriors = [
        (count + _SMOOTHING_PSEUDOCOUNT * prior)
        / (F.count("*") + _SMOOTHING_PSEUDOCOUNT)
        for count, prior in zip(counts, priors)
    ]
    log_ratios = array(
        *(log(posterior / prior) for posterior, prior in zip(posteriors, priors))
    )
    occurrences = labelled.select("label", explode("terms").alias("term"))
    return occurrences.groupBy("term").agg(log_ratios.alias("evidence"))


def backtest_headlines(articles: DataFrame, cutoff: date) -> BacktestResult:
    """Fit naive Bayes on labelled articles before ``cutoff`` and classify those on or after it.

    The model is a per-term DataFrame, built by aggregation and applied with a join, so there is
    no limit on corpus or vocabulary size.
    """
    examples = materialize(_build_examples(articles))
    train_df = examples.filter(col("published") < cutoff).dropna(subset="label")
    test_df = examples.filter(col("published") >= cutoff)

    counts = dict(train_df.groupBy("label").count().collect())
    priors = [
        (counts.get(label, 0) + 1) / (sum(counts.values()) + len(LABELS))
        for label in LABELS
    ]
    model = materialize(_term_log_likelihood_ratios(train_df, priors))
    label_scores = (
        struct(
            (coalesce(F.sum(col("evidence")[i]), lit(0.0)) + math.log(prior)).alias(
                "odds"
            ),
            lit(label == "Neutral").alias("wins_a_tie"),
            lit(label).alias("label"),
        )
        for i, (label, prior) in enumerate(zip(LABELS, priors))
    )
    occurrences = test_df.select("url", "label", explode_outer("terms").alias("term"))
    by_article = salted_join(occurrences, model, ["term"], "left").groupBy(
        "url", "label"
    )
    predictions = materialize(
        by_article.agg(greatest(*label_scores)["label"].alias("predicted"))
    )
    accuracy = avg((col("label") == col("predicted")).cast("int")).alias("accuracy")
    return BacktestResult(
        model, predictions, predictions.agg(accuracy).first().asDict()
    )


def headline_sentiment_model(
    spark: SparkSession, data_dir: str, cutoff: date | str = "2024-03-05"
) -> DataFrame:
    """Return the provider and predicted labels for articles published on or after ``cutoff``."""
    responses = news.read_news(spark, data_dir)
    articles = news.get_latest_articles(
        responses, "title", "summary", "overall_sentiment_label"
    )
    return backtest_headlines(articles, parse_date(cutoff)).report("headline sentiment")
