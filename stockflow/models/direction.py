"""Predict whether a ticker's next close is higher from its latest return and news sentiment."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, least, lit, sequence, signum, when

from stockflow.feeds.history import daily_closes, ticker_date_window
from stockflow.feeds.mentions import aggregate_daily_sentiment
from stockflow.models.evaluation import BacktestResult
from stockflow.sources.tables import parse_date, read_table
from stockflow.workspace import materialize

_FEATURES = ["move", "tone_today", "tone_before"]
_NEWS_LOOKBACK_DAYS = 3

# Splits and bad ticks show as huge returns, which would otherwise dominate the fit.
_MAX_ABS_RETURN = 0.03


def _build_examples(closes: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Build point-in-time features for each bar, labelled with the next bar's direction."""

    def average_sentiment(condition: Column) -> Column:
        # Smooth with one extra neutral mention so a single article isn't treated as a consensus.
        return F.sum(when(condition, col("points"))) / (
            F.sum(when(condition, col("scored"))) + 1
        )

    age = col("age")
    recent_news = (
        sentiment.withColumn("age", explode(sequence(lit(0), lit(_NEWS_LOOKBACK_DAYS))))
        .groupBy("ticker", (col("news_date") + age).alias("bar_date"))
        .agg(
            average_sentiment(age == 0).alias("tone_today"),
            average_sentiment(age > 0).alias("tone_before"),
        )
    )
    daily_return = col("daily_return")
    bars = closes.select(
        "ticker",
        "bar_date",
        lead("bar_date").over(ticker_date_window()).alias("next_date"),
        (lead("close_price").over(ticker_date_window()) > col("close_price")).alias(
            "went_up"
        ),
        (signum(daily_return) * least(F.abs(daily_return), lit(_MAX_ABS_RETURN))).alias(
            "move"
        ),
    )
    return bars.join(recent_news, ["ticker", "bar_date"], "left").fillna(0.0, _FEATURES)


def backtest_direction(
    closes: DataFrame, sentiment: DataFrame, cutoff: date
) -> BacktestResult:
    """Fit a logistic regression on outcomes known before ``cutoff`` and score later bars."""
    label = col("went_up").cast("double")
    examples = materialize(_build_examples(closes, sentiment)).withColumn(
        "label", label
    )
    train_df = examples.filter(col("next_date") < cutoff)
    test_df = examples.filter(col("bar_date") >= cutoff)

    model = None
    scored = test_df.withColumn("probability", lit(0.5))
    if not train_df.isEmpty():
        assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
        classifier = LogisticRegression(
            family="binomial", regParam=0.001, maxIter=20, tol=1e-4
        )
        model = Pipeline(stages=[assembler, classifier]).fit(train_df)
        scored = model.transform(test_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )

    labelled = scored.dropna(subset="label")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = None if labelled.isEmpty() else evaluator.evaluate(labelled)
    predictions = scored.select("ticker", "bar_date", "went_up", "probability")
    return BacktestResult(model, predictions, {"area_under_roc": auc})


def next_day_direction_model(
    spark: SparkSession, data_dir: str, cutoff: date | str = "2023-12-01"
) -> DataFrame:
    """Return the probability of a rise and the actual outcome for bars on or after ``cutoff``."""
    sentiment = aggregate_daily_sentiment(read_table(spark, data_dir, "news_sentiment"))
    backtest = backtest_direction(
        daily_closes(spark, data_dir), sentiment, parse_date(cutoff)
    )
    return backtest.report("next-day direction")
