"""Price ratios and statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, max_by, min_by, stddev_pop, try_divide

_TICKS_PER_UNIT = 10_000


def relative_change(price: Column, base_price: Column) -> Column:
    """Return ``price / base_price - 1`` as a double.

    Prices are converted to integer ticks before dividing, so equal ratios produce identical
    doubles and ties or zero variance can be detected by exact comparison.
    """
    ticks, base_ticks = (
        (value * _TICKS_PER_UNIT).cast("bigint") for value in (price, base_price)
    )
    return try_divide(ticks, base_ticks) - 1


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation aggregate of non-null columns; null if either is constant."""
    return try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))


def ohlcv_aggregates(time_col: str) -> list[Column]:
    """Return the aggregates that roll up bars, ordered by ``time_col``, into one OHLCV bar."""
    return [
        min_by("open_price", time_col).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", time_col).alias("close_price"),
        F.sum("volume").alias("volume"),
    ]
