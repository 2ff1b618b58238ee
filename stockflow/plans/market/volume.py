"""Trading volume analytics: VWAP, intraday profiles, spikes and quantiles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    flatten,
    floor,
    format_string,
    greatest,
    lit,
    percentile_approx,
    posexplode_outer,
    sort_array,
    struct,
)

from stockflow.feeds import history
from stockflow.functions.clock import minute_of_day
from stockflow.functions.typed import all_not_null
from stockflow.operators.columns import with_columns_computed_once
from stockflow.workspace import materialize

_SLOT_MINUTES = 30

# The relative rank error of ``percentile_approx`` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day's running volume, high, low and VWAP for each minute bar."""
    is_valid = history.all_positive("high_price", "low_price", "close_price", "volume")
    bars = history.with_bar_date(history.minute_bars(spark, data_dir).filter(is_valid))
    day_window = Window.partitionBy("ticker", "bar_date").orderBy("bar_time")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    typical_price = (col("high_price") + col("low_price") + col("close_price")).cast(
        "double"
    ) / 3
    day_volume = F.sum("volume").over(running_window)
    return bars.select(
        "ticker",
        "bar_time",
        day_volume.alias("day_volume"),
        F.max("high_price").over(running_window).alias("day_high"),
        F.min("low_price").over(running_window).alias("day_low"),
        (F.sum(typical_price * col("volume")).over(running_window) / day_volume).alias(
            "vwap"
        ),
    )


def _read_minute_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = history.minute_bars(spark, data_dir).filter(history.all_positive("volume"))
    return history.with_bar_date(bars.select("ticker", "bar_time", "volume"))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each half-hour slot's share of volume, per ticker and for the whole market."""
    slot_start = floor(minute_of_day(col("bar_time")) / _SLOT_MINUTES) * _SLOT_MINUTES
    volume, start = col("volume"), col("start")
    slot_volumes = materialize(
        _read_minute_volumes(spark, data_dir)
        .groupBy("ticker", slot_start.alias("start"))
        .agg(F.sum(volume).alias("volume"), count_distinct("bar_date").alias("days"))
    )
    # A day has only 48 slots, so the market profile fits in one partition and can be broadcast.
    market_profile = slot_volumes.groupBy("start").agg(
        F.sum(volume.cast("double")).alias("volume")
    )
    market_profile = market_profile.select(
        "start",
        (volume / F.sum(volume).over(Window.partitionBy())).alias("market_share"),
    )
    return slot_volumes.join(broadcast(market_profile), "start").select(
        "ticker",
        format_string("%02d:%02d", floor(start / 60), start % 60).alias("slot"),
        "volume",
        "days",
        (volume / F.sum(volume).over(Window.partitionBy("ticker"))).alias(
            "ticker_share"
        ),
        "market_share",
    )


def volume_spikes(
    spark: SparkSession, data_dir: str, lookback: int = 30, factor: float = 5.0
) -> DataFrame:
    """Find minutes with at least ``factor`` times the median volume of the prior ``lookback`` bars.

    Bars are grouped by ticker and date. Only the trailing volumes of earlier days are carried
    over, so no task holds a ticker's full minute history.
    """

    def take_trailing(volumes: Column) -> Column:
        start = greatest(array_size(volumes) - lookback + 1, lit(1))
        return F.slice(volumes, start, lookback)

    day_keys = ["ticker", "bar_date"]
    sorted_bars = sort_array(collect_list(struct("bar_time", "volume")))
    # Filter null join keys up front so both sides of the join reuse the same scan and shuffle.
    bars_by_day = (
        _read_minute_volumes(spark, data_dir)
        .filter(all_not_null(*day_keys))
        .groupBy(*day_keys)
    )
    bars_by_day = bars_by_day.agg(sorted_bars.alias("bars"))
    # Every day has at least one bar, so going back ``lookback`` days is always enough.
    lookback_window = (
        Window.partitionBy("ticker").orderBy("bar_date").rowsBetween(-lookback, -1)
    )
    prior_volumes = flatten(
        collect_list(take_trailing(col("bars.volume"))).over(lookback_window)
    )
    carryover = bars_by_day.select(*day_keys, prior_volumes.alias("lead")).withColumn(
        "lead", take_trailing(col("lead"))
    )

    bars = (
        bars_by_day.join(carryover, day_keys)
        .withColumn("volumes", concat("lead", "bars.volume"))
        .select(
            "ticker", "lead", "volumes", posexplode_outer("bars").alias("index", "bar")
        )
        .withColumn("first", array_size("lead") + col("index") - lookback + 1)
        .filter(col("first") >= 1)
    )
    recent_volumes = col("recent")
    middle_sum = (
        recent_volumes[(lookback - 1) // 2].cast("double")
        + recent_volumes[lookback // 2]
    )
    return (
        with_columns_computed_once(
            bars, recent=sort_array(F.slice("volumes", col("first"), lookback))
        )
        .select("ticker", "bar.*", (middle_sum / 2).alias("baseline"))
        .filter(col("volume") >= factor * col("baseline"))
        .withColumn("ratio", col("volume") / col("baseline"))
    )


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's p50, p90 and p99 one-minute volumes using a mergeable sketch."""
    bars = history.minute_bars(spark, data_dir).filter(col("volume") >= 0)
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "volume", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return bars.groupBy("ticker").agg(
        count("*").alias("bars"),
        *(estimates[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
    )
