"""Forecast a session's volume from the ticker's recent and long-run volume."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    row_number,
    sqrt,
    try_divide,
)

from stockflow.feeds import history
from stockflow.models.evaluation import BacktestResult
from stockflow.sources.tables import parse_date
from stockflow.workspace import materialize

# Lookback windows in trading sessions: a week, a month and a quarter.
_HORIZONS = {"week_gap": 5, "month_gap": 21, "quarter_gap": 63}

# Clip the predicted change to a factor of e ** 20 either way to keep forecasts finite and positive.
_MAX_VOLUME_STEP = 20.0


def _build_examples(bars: DataFrame) -> DataFrame:
    """Compute each bar's log-volume change and the previous bar's gaps to its trailing means.

    Using log differences lets one model handle tickers at any volume scale.
    """
    window = history.ticker_date_window()
    prev_log_volume = log("previous_volume")

    def trailing_mean(sessions: int) -> Column:
        total = lag("total").over(window) - lag("total", sessions + 1, 0.0).over(window)
        return try_divide(total, least(row_number().over(window) - 1, lit(sessions)))

    window_columns = {
        "previous_volume": lag("volume").over(window),
        "total": F.sum(log("volume")).over(window),
    }
    gaps = {
        name: trailing_mean(sessions) - prev_log_volume
        for name, sessions in _HORIZONS.items()
    }
    return (
        bars.filter(history.all_positive("volume"))
        .select("ticker", "bar_date", "volume")
        .withColumns(window_columns)
        .withColumns(gaps)
        .withColumn("label", log("volume") - prev_log_volume)
        .dropna(subset="previous_volume")
        .drop("total")
    )


def backtest_volume(bars: DataFrame, cutoff: date) -> BacktestResult:
    """Fit a linear regression on bars before ``cutoff`` and forecast those on or after it.

    Metrics are the root mean squared log errors of the model and of a previous-volume baseline.
    """
    examples = materialize(_build_examples(bars))
    train_df = examples.filter(col("bar_date") < cutoff)
    test_df = examples.filter(col("bar_date") >= cutoff)

    model = None
    scored = test_df.withColumn("prediction", col("month_gap"))
    if not train_df.isEmpty():
        assembler = VectorAssembler(inputCols=list(_HORIZONS), outputCol="features")
        regression = LinearRegression(solver="normal", regParam=1e-4)
        model = Pipeline(stages=[assembler, regression]).fit(train_df)
        scored = model.transform(test_df)
    log_change = greatest(
        least("prediction", lit(_MAX_VOLUME_STEP)), lit(-_MAX_VOLUME_STEP)
    )
    forecast = (col("previous_volume") * exp(log_change)).alias("forecast")
    predictions = scored.select(
        "ticker", "bar_date", "volume", "previous_volume", forecast
    )

    def rmsle(column: str) -> Column:
        return sqrt(avg(log(col(column) / col("volume")) ** 2))

    errors = predictions.agg(rmsle("forecast"), rmsle("previous_volume"))
    return BacktestResult(
        model, predictions, errors.toDF("error", "baseline_error").first().asDict()
    )


def volume_forecast_model(
    spark: SparkSession, data_dir: str, cutoff: date | str = "2023-12-01"
) -> DataFrame:
    """Return the one-session-ahead volume forecast for each bar on or after ``cutoff``."""
    backtest = backtest_volume(history.daily_bars(spark, data_dir), parse_date(cutoff))
    return backtest.report("volume forecast")
