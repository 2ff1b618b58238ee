"""Technical indicators over each ticker's daily closes. Prices aren't adjusted for splits."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    lag,
    lit,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from stockflow.feeds.history import daily_closes, ticker_date_window
from stockflow.functions.prices import relative_change

SESSIONS_PER_YEAR = 252


def daily_returns_volatility(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Compute daily and cumulative returns, and annualised volatility over ``window`` returns."""
    ticker_window = ticker_date_window()
    cumulative_return = relative_change(
        col("close_price"), first("close_price").over(ticker_window)
    )
    rolling_stddev = stddev_samp("daily_return").over(
        ticker_window.rowsBetween(1 - window, 0)
    )
    annualised_stddev = rolling_stddev * math.sqrt(SESSIONS_PER_YEAR)
    volatility = when(row_number().over(ticker_window) > window, annualised_stddev)
    return daily_closes(spark, data_dir).select(
        "ticker",
        "bar_date",
        "close_price",
        "daily_return",
        cumulative_return.alias("cumulative_return"),
        volatility.alias("volatility"),
    )


def moving_average_crosses(
    spark: SparkSession, data_dir: str, short: int = 20, long: int = 50
) -> DataFrame:
    """Find upward and downward crossovers of the ``short`` and ``long`` moving averages of closes.

    Both rolling sums are differences of one cumulative decimal sum, so comparisons are exact and
    the cost is independent of the window lengths.
    """
    ticker_window = ticker_date_window()
    running_total = col("total")

    def rolling_sum(num_bars: int) -> Column:
        return running_total - coalesce(
            lag(running_total, num_bars).over(ticker_window), lit(0)
        )

    running_columns = {
        "total": F.sum("close_price").over(ticker_window),
        "number": row_number().over(ticker_window),
    }
    return (
        daily_closes(spark, data_dir)
        .withColumns(running_columns)
        .withColumns({"short_sum": rolling_sum(short), "long_sum": rolling_sum(long)})
        .filter(col("number") >= long)
        .withColumn("above", col("short_sum") * long > col("long_sum") * short)
        .withColumn("crossed", col("above") != lag("above").over(ticker_window))
        .filter("crossed")
        .select(
            "ticker",
            "bar_date",
            when(col("above"), "up").otherwise("down").alias("direction"),
            "close_price",
            (col("short_sum").cast("double") / short).alias("short_average"),
            (col("long_sum").cast("double") / long).alias("long_average"),
        )
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown on closes, with its peak, trough and recovery dates."""
    ticker_window = ticker_date_window()
    close = col("close_price")
    bar_date = col("bar_date")
    peak = col("peak")
    drawdown = struct(
        relative_change(close, peak).alias("change"), bar_date, peak, "peak_date"
    )
    worst_drawdown = col("worst")
    is_recovered = (bar_date > worst_drawdown["bar_date"]) & (
        close >= worst_drawdown["peak"]
    )
    return (
        daily_closes(spark, data_dir)
        .withColumn("peak", F.max(close).over(ticker_window))
        .withColumn(
            "peak_date", F.max(when(close == peak, bar_date)).over(ticker_window)
        )
        .withColumn(
            "worst",
            F.min(when(close < peak, drawdown)).over(Window.partitionBy("ticker")),
        )
        .groupBy("ticker")
        .agg(
            coalesce(-F.min(worst_drawdown["change"]), lit(0.0)).alias("max_drawdown"),
            F.min(worst_drawdown["peak_date"]).alias("peak_date"),
            F.min(worst_drawdown["bar_date"]).alias("trough_date"),
            F.min(when(is_recovered, bar_date)).alias("recovery_date"),
        )
    )


def macd_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-day EMAs, their difference (MACD) and its 9-day signal line.

    No window function expresses the EMA recurrence, so each ticker's closes are collected into an
    array. Each step computes one session, vectorised across all tickers in an Arrow batch.
    """

    def compute_macd_batches(batches):
        for batch in batches:
            lengths = batch["closes"].value_lengths().to_numpy()
            offsets = np.cumsum(lengths) - lengths

            def compute_ema(values: np.ndarray, span: int) -> np.ndarray:
                ema = values.copy()
                for step in range(1, lengths.max(initial=0)):
                    indices = offsets[lengths > step] + step
                    previous_ema = ema[indices - 1]
                    ema[indices] = previous_ema + 2 / (span + 1) * (
                        values[indices] - previous_ema
                    )
                return ema

            closes = batch["closes"].flatten().to_numpy()
            fast_ema = compute_ema(closes, 12)
            slow_ema = compute_ema(closes, 26)
            yield pa.RecordBatch.from_pydict(
                {
                    "ticker": batch["ticker"].take(
                        np.repeat(np.arange(len(lengths)), lengths)
                    ),
                    "bar_date": batch["dates"].flatten(),
                    "ema_12": fast_ema,
                    "ema_26": slow_ema,
                    "macd": fast_ema - slow_ema,
                    "signal": compute_ema(fast_ema - slow_ema, 9),
                }
            )

    bar = struct("bar_date", col("close_price").cast("double").alias("close"))
    series = (
        daily_closes(spark, data_dir)
        .groupBy("ticker")
        .agg(sort_array(collect_list(bar)).alias("bars"))
    )
    price_arrays = series.select(
        "ticker", col("bars.bar_date").alias("dates"), col("bars.close").alias("closes")
    )
    indicator_schema = "ema_12 double, ema_26 double, macd double, signal double"
    return price_arrays.mapInArrow(
        compute_macd_batches, f"ticker string, bar_date date, {indicator_schema}"
    )
