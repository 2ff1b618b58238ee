"""Quality checks for duplicate, late, revised, invalid and inconsistent bars in the price tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    least,
    lit,
    max_by,
    struct,
    when,
)

from stockflow.feeds import history
from stockflow.functions.clock import DAY, MINUTE, epoch_micros, in_session
from stockflow.operators.ordered import with_block, with_preceding_max
from stockflow.schemas import BAR_VALUE_COLUMNS
from stockflow.sources.tables import distinct_dates, read_table


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows, distinct bars and defects in the latest versions, per table and ticker."""

    def build_report(table_name: str, time_column: str) -> DataFrame:
        raw_bars = read_table(spark, data_dir, table_name)
        latest_bars = history.get_latest_bars(
            raw_bars, time_column, count("*").alias("copies")
        )
        counts = latest_bars.groupBy("ticker").agg(
            F.sum("copies").alias("stored_rows"),
            count("*").alias("bars"),
            *(
                count_if(condition).alias(name)
                for name, condition in history.bar_defect_conditions().items()
            ),
        )
        return counts.select(lit(table_name).alias("store"), "*")

    return build_report("minute_bars", "bar_time").unionByName(
        build_report("daily_bars", "bar_date")
    )


def load_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report latency from bar end to first load, and late bar counts, per table and session.

    A minute bar is late after five minutes, and a daily bar after four days to allow for long
    weekends.
    """

    def build_report(
        table_name: str, time_column: str, bar_duration: int, max_delay: int
    ) -> DataFrame:
        raw_bars = read_table(spark, data_dir, table_name)
        first_loads = raw_bars.groupBy("ticker", time_column).agg(
            F.min("loaded_at").alias("first_load")
        )
        delay = (
            epoch_micros(col("first_load"))
            - epoch_micros(col(time_column))
            - bar_duration
        )
        session_stats = first_loads.groupBy(
            col(time_column).cast("date").alias("bar_date")
        ).agg(
            count("*").alias("bars"),
            count_if(delay > max_delay).alias("late_bars"),
            avg(delay / MINUTE).alias("mean_delay_minutes"),
            F.max(delay / MINUTE).alias("max_delay_minutes"),
        )
        return session_stats.select(lit(table_name).alias("store"), "*")

    minute_report = build_report(
        "minute_bars", "bar_time", bar_duration=MINUTE, max_delay=5 * MINUTE
    )
    return minute_report.unionByName(
        build_report("daily_bars", "bar_date", bar_duration=DAY, max_delay=4 * DAY)
    )


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every load that changed a stored minute bar, with the names of the changed columns.

    Exact duplicates are removed before the shuffle, and heavily reloaded bars are split into
    blocks to limit skew.
    """
    raw_bars = read_table(spark, data_dir, "minute_bars")
    bar_keys = ["ticker", "bar_time"]
    order_columns = ["loaded_at"]
    versions = with_block(raw_bars, bar_keys, order_columns).distinct()
    versions_with_previous = with_preceding_max(
        versions,
        bar_keys,
        order_columns,
        previous=struct("loaded_at", *BAR_VALUE_COLUMNS),
    )
    previous = col("previous")
    changed_columns = (
        when(~col(name).eqNullSafe(previous[name]), name) for name in BAR_VALUE_COLUMNS
    )
    revisions = versions_with_previous.filter(previous.isNotNull()).select(
        *bar_keys,
        "loaded_at",
        previous["loaded_at"].alias("previous_loaded_at"),
        concat_ws(",", *changed_columns).alias("changed"),
        previous["close_price"].alias("old_close"),
        col("close_price").alias("new_close"),
        previous["volume"].alias("old_volume"),
        col("volume").alias("new_volume"),
    )
    return revisions.filter(col("changed") != "")


def daily_minute_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each daily bar with the regular-session minute bars of the same day.

    Differences are the daily value minus the minute aggregate. Only dates on which at least one
    ticker has regular-session minute bars are checked.
    """
    minute_bars = history.minute_bars(spark, data_dir).filter(
        in_session(col("bar_time"))
    )
    close_time = when(col("close_price").isNotNull(), col("bar_time"))
    minute_aggregates = (
        history.with_bar_date(minute_bars)
        .groupBy("ticker", "bar_date")
        .agg(
            count("*").alias("minute_count"),
            F.max("high_price").alias("minute_high"),
            F.min("low_price").alias("minute_low"),
            max_by("close_price", close_time).alias("minute_close"),
            F.sum("volume").alias("minute_volume"),
        )
    )
    raw_minute_bars = read_table(spark, data_dir, "minute_bars").filter(
        in_session(col("bar_time"))
    )
    session_dates = distinct_dates(raw_minute_bars, col("bar_time").cast("date"))
    daily_bars = history.daily_bars(spark, data_dir).filter(
        col("bar_date").isin(session_dates)
    )

    differences = {
        "high_diff": col("high_price") - col("minute_high"),
        "low_diff": col("low_price") - col("minute_low"),
        "close_diff": col("close_price") - col("minute_close"),
        "volume_diff": col("volume") - col("minute_volume"),
    }
    is_match = least(*(difference.eqNullSafe(0) for difference in differences.values()))
    status = (
        when(col("has_daily").isNull(), "no_daily")
        .when(col("minute_count").isNull(), "no_minutes")
        .when(is_match, "match")
        .otherwise("differs")
    )
    joined = minute_aggregates.join(
        daily_bars.withColumn("has_daily", lit(True)), ["ticker", "bar_date"], "full"
    )
    return joined.select(
        "ticker",
        "bar_date",
        coalesce("minute_count", lit(0)).alias("minute_count"),
        *(difference.alias(name) for name, difference in differences.items()),
        status.alias("verdict"),
    )
