"""Readers for the append-only price tables, where each load adds a new version of a bar.

Deduplicating to the latest version is the only step that processes all of a ticker's raw rows, and
it groups by both ticker and time. After that, a ticker has one row per session or minute, so window
partitions by ticker (daily bars) or by ticker and day (minute bars) are bounded by the calendar.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import col, greatest, lag, least, max_by

from stockflow.functions.prices import relative_change
from stockflow.functions.typed import all_not_null
from stockflow.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS
from stockflow.sources.tables import read_table


def get_latest_bars(bars: DataFrame, time_col: str, *extra_aggs: Column) -> DataFrame:
    """Return one row per bar, with the values from its latest load and any ``extra_aggs``.

    A bar's rows within one load are duplicates, so each column can be aggregated independently.
    This keeps the plan a hash aggregation and lets Spark prune unused columns.
    """
    latest_values = [
        max_by(name, "loaded_at").alias(name) for name in BAR_VALUE_COLUMNS
    ]
    return bars.groupBy("ticker", time_col).agg(*latest_values, *extra_aggs)


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each minute bar."""
    return get_latest_bars(read_table(spark, data_dir, "minute_bars"), "bar_time")


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each daily bar."""
    return get_latest_bars(read_table(spark, data_dir, "daily_bars"), "bar_date")


def all_positive(*col_names: str) -> Column:
    """Return a condition that is true when all given columns are non-null and positive."""
    return reduce(and_, (col(name) > 0 for name in col_names))


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ``ticker`` and ordered by ``bar_date``."""
    return Window.partitionBy("ticker").orderBy("bar_date")


def daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read latest daily bars with a positive close, adding ``previous_close`` and ``daily_return``.

    Both columns use the ticker's previous valid bar and are null for its first bar.
    """
    return (
        daily_bars(spark, data_dir)
        .filter(all_positive("close_price"))
        .withColumn("previous_close", lag("close_price").over(ticker_date_window()))
        .withColumn(
            "daily_return", relative_change(col("close_price"), col("previous_close"))
        )
    )


def read_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``ticker, bar_date, daily_return`` for each bar that has a previous close."""
    closes = daily_closes(spark, data_dir).filter(col("previous_close").isNotNull())
    return closes.select("ticker", "bar_date", "daily_return")


def with_bar_date(bars: DataFrame) -> DataFrame:
    """Add a ``bar_date`` column derived from each minute bar's ``bar_time``."""
    return bars.withColumn("bar_date", col("bar_time").cast("date"))


def bar_defect_conditions() -> dict[str, Column]:
    """Return row-level conditions that flag invalid bars. Nulls do not fail the range checks."""
    min_price = least(*PRICE_COLUMNS)
    max_price = greatest(*PRICE_COLUMNS)
    return {
        "incomplete": ~all_not_null(*BAR_VALUE_COLUMNS),
        "bad_price": min_price <= 0,
        "bad_range": (col("high_price") < max_price) | (col("low_price") > min_price),
        "bad_volume": col("volume") < 0,
    }
