"""Gap detection for each ticker's minute and daily bars."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    broadcast,
    col,
    collect_set,
    explode,
    inline,
    last,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zip_with,
)

from stockflow.feeds import history
from stockflow.functions.clock import (
    SESSION_CLOSE,
    SESSION_OPEN,
    at_minute,
    in_session,
    minute_of_day,
)
from stockflow.sources.tables import read_table


def minute_gaps(spark: SparkSession, data_dir: str, min_minutes: int = 10) -> DataFrame:
    """Find gaps in minute bars during regular trading sessions, as candidates for backfill.

    Each ticker and day is aggregated to its set of covered minutes (at most 390) in one shuffle.
    """
    ts = col("bar_time")
    bars = history.with_bar_date(
        read_table(spark, data_dir, "minute_bars").filter(in_session(ts))
    )
    covered_minutes = sort_array(collect_set(minute_of_day(ts)))
    daily_coverage = bars.groupBy("ticker", "bar_date").agg(
        covered_minutes.alias("covered")
    )
    intervals = zip_with(
        array_prepend("covered", SESSION_OPEN - 1),
        array_append("covered", SESSION_CLOSE),
        lambda prev, curr: struct((prev + 1).alias("start"), curr.alias("end")),
    )
    gaps = daily_coverage.select("ticker", "bar_date", inline(intervals)).select(
        "ticker",
        at_minute(col("bar_date"), col("start")).alias("gap_start"),
        at_minute(col("bar_date"), col("end")).alias("gap_end"),
        (col("end") - col("start")).alias("minutes"),
    )
    return gaps.filter(col("minutes") >= min_minutes)


def daily_missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions missing within each ticker's history, with a forward-filled close.

    A session is a date on which any ticker has a bar. Only the gaps are exploded, which avoids a
    cross join of tickers and sessions.
    """
    dates = read_table(spark, data_dir, "daily_bars").select("bar_date").distinct()
    # At most one row per calendar day, so an unpartitioned window and a broadcast are both safe.
    session_number = row_number().over(Window.orderBy("bar_date"))
    calendar = broadcast(dates.withColumn("session", session_number))

    ticker_window = history.ticker_date_window()
    valid_close = when(history.all_positive("close_price"), col("close_price"))
    gaps = (
        history.daily_bars(spark, data_dir)
        .join(calendar, "bar_date")
        .select(
            "ticker",
            "session",
            col("bar_date").alias("previous_date"),
            (lead("session").over(ticker_window) - col("session") - 1).alias("length"),
            last(valid_close, ignorenulls=True)
            .over(ticker_window)
            .alias("carried_close"),
        )
        .filter(col("length") > 0)
    )
    return (
        gaps.withColumn("sessions_missed", explode(sequence(lit(1), "length")))
        .withColumn("session", col("session") + col("sessions_missed"))
        .join(calendar, "session")
        .select(
            "ticker", "bar_date", "previous_date", "sessions_missed", "carried_close"
        )
    )
