"""Detect and adjust for stock splits, which appear as large overnight moves in provider prices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    product,
    struct,
    when,
)

from stockflow.feeds import history

# Relative tolerance between the price ratio and the split ratio: overnight, and over both sessions.
_OVERNIGHT_TOLERANCE = 0.05
_TWO_DAY_TOLERANCE = 0.25

# Number of sessions in the geometric mean volume on each side of a candidate split.
_VOLUME_SESSIONS = 10


def _nearest_split_ratio(price_ratio: Column) -> Column:
    """Return the nearest of 5-for-4, 4-for-3, 3-for-2, 5-for-2, n-for-1 and their reverse splits."""
    magnitude = greatest(price_ratio, 1 / price_ratio)
    ratios = [lit(5 / 4), lit(4 / 3), lit(3 / 2), lit(5 / 2), F.round(magnitude)]
    nearest = least(
        *(struct(F.abs(magnitude / r - 1).alias("off"), r.alias("r")) for r in ratios)
    )
    return when(price_ratio >= 1, nearest["r"]).otherwise(1 / nearest["r"])


def adjust_for_splits(bars: DataFrame, confirm_by_volume: bool = True) -> DataFrame:
    """Return daily bars with a positive close, adjusted to each ticker's latest share basis.

    ``price_step`` is the number of new shares per old share on a candidate split date. Both opens
    and closes must reflect the ratio, so a single bad close is not a candidate. A candidate becomes
    ``split_ratio`` if mean volume moves at least half as far in the opposite direction on a log
    scale, which distinguishes a split from a crash. Disable ``confirm_by_volume`` for providers
    that adjust volumes but not prices.
    """
    ticker_window = history.ticker_date_window()
    close_price = col("close_price").cast("double")
    open_price = when(col("open_price") > 0, col("open_price").cast("double"))
    # If an open is invalid, cross-check against the adjacent session's close instead.
    price_before = coalesce(
        lag(open_price).over(ticker_window), lag(close_price, 2).over(ticker_window)
    )
    price_after = coalesce(open_price, lead(close_price).over(ticker_window))
    overnight_ratio = col("overnight")
    nearest_ratio = col("ratio")
    is_split_candidate = (
        (nearest_ratio != 1)
        & (F.abs(overnight_ratio / nearest_ratio - 1) <= _OVERNIGHT_TOLERANCE)
        & (F.abs(col("two_days") / nearest_ratio - 1) <= _TWO_DAY_TOLERANCE)
    )
    mean_log_volume = avg(when(col("volume") > 0, log("volume")))
    log_volume_change = mean_log_volume.over(
        ticker_window.rowsBetween(0, _VOLUME_SESSIONS - 1)
    ) - mean_log_volume.over(ticker_window.rowsBetween(-_VOLUME_SESSIONS, -1))
    is_confirmed = lit(not confirm_by_volume) | (
        col("volume_step") / log("price_step") >= 0.5
    )
    latest_first_window = Window.partitionBy("ticker").orderBy(desc("bar_date"))
    later_days_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        bars.filter(history.all_positive("close_price"))
        .withColumn("overnight", lag(close_price).over(ticker_window) / price_after)
        .withColumns(
            {"two_days": price_before / close_price, "volume_step": log_volume_change}
        )
        .withColumn("ratio", _nearest_split_ratio(overnight_ratio))
        .withColumn("price_step", when(is_split_candidate, nearest_ratio))
        .withColumn("split_ratio", when(is_confirmed, col("price_step")))
        .withColumn(
            "shares", coalesce(product("split_ratio").over(later_days_window), lit(1.0))
        )
        .select(
            "ticker",
            "bar_date",
            "close_price",
            "split_ratio",
            (close_price / col("shares")).alias("adjusted_close"),
            (col("volume") * col("shares")).alias("adjusted_volume"),
            "price_step",
        )
    )


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split-adjusted daily closes and volumes for continuous charts."""
    return adjust_for_splits(history.daily_bars(spark, data_dir))
