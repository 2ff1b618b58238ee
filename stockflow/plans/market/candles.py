"""Resampled OHLCV candles for price charts."""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lag,
    lit,
    struct,
    trunc,
)

from stockflow.feeds import history
from stockflow.functions.clock import epoch_micros, floor_micros, from_micros
from stockflow.functions.prices import ohlcv_aggregates, relative_change
from stockflow.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS


def intraday_candles(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = (5, 15, 60)
) -> DataFrame:
    """Resample complete minute bars to candles of each width in minutes, aligned to midnight.

    All widths are rolled up from the finest candles within the same ticker and date partition.
    """
    partition_keys = ["ticker", "bar_date"]
    complete_bars = history.minute_bars(spark, data_dir).dropna(
        subset=BAR_VALUE_COLUMNS
    )
    bars = history.with_bar_date(complete_bars).repartition(*partition_keys)
    start = floor_micros(epoch_micros(col("bar_time")), gcd(*widths)).alias("start")
    base_candles = bars.groupBy(*partition_keys, start).agg(
        *ohlcv_aggregates("bar_time"), count("*").alias("bars")
    )
    window_start = floor_micros(col("start"), col("width_minutes"))
    return (
        base_candles.withColumn("width_minutes", explode(lit(list(widths))))
        .groupBy(*partition_keys, "width_minutes", window_start.alias("window_start"))
        .agg(*ohlcv_aggregates("start"), F.sum("bars").alias("bars"))
        .withColumn("window_start", from_micros(col("window_start")))
        .drop("bar_date")
    )


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly and monthly candles with each ticker's period-over-period return."""
    bars = history.daily_bars(spark, data_dir).dropna(subset="volume")
    period_window = Window.partitionBy("ticker", "period").orderBy("period_start")
    period_return = relative_change(
        col("close_price"), lag("close_price").over(period_window)
    )
    period_starts = [
        struct(
            lit(period).alias("period"), trunc("bar_date", period).alias("period_start")
        )
        for period in ("week", "month")
    ]
    return (
        bars.filter(history.all_positive(*PRICE_COLUMNS))
        .repartition("ticker")
        .select("*", inline(array(*period_starts)))
        .groupBy("ticker", "period", "period_start")
        .agg(*ohlcv_aggregates("bar_date"), count("*").alias("bars"))
        .withColumn("period_return", period_return)
    )
