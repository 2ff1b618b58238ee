"""Change tracking for each board's lists across runs.

A board has at most one run per day, so its window partitions are bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    array_union,
    col,
    count,
    explode,
    lag,
    lead,
    max_by,
    nullifzero,
    posexplode,
    row_number,
    when,
)

from stockflow.feeds.movers import rankings, with_payload
from stockflow.feeds.rankings import scrape_lists
from stockflow.feeds.responses import get_latest_responses, no_error_status
from stockflow.operators.ordered import with_streak
from stockflow.schemas import RUN_KEYS
from stockflow.sinks.table import publish
from stockflow.sources.tables import read_table
from stockflow.sources.ticker_lists import parse_list_entries
from stockflow.workspace import scratch_dir


def build_membership_history(lists: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the SCD Type 2 history of each board's tickers.

    ``valid_to`` is the date of the first list without the ticker, or null if it is still listed.
    A day without a list doesn't close the validity interval.
    """
    run_window = Window.partitionBy("board_id").orderBy("run_date")
    numbered = lists.withColumns(
        {
            "number": row_number().over(run_window),
            "next_date": lead("run_date").over(run_window),
        }
    )
    intervals = (
        with_streak(
            parse_list_entries(numbered).distinct(), ["board_id", "ticker"], "number"
        )
        .groupBy("board_id", "ticker", "streak")
        .agg(
            F.min("run_date").alias("valid_from"),
            max_by("next_date", "run_date").alias("valid_to"),
            count("*").cast("int").alias("lists"),
        )
    )
    return publish(intervals.drop("streak"), path)


def watch_list_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the membership history from all watch lists and return it."""
    lists = read_table(spark, data_dir, "watch_lists")
    return build_membership_history(lists, scratch_dir(spark, "membership"))


def ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that entered, left or moved in a board's top list since its prior valid run."""
    run_window = Window.partitionBy("board_id").orderBy("run_date")
    lists = scrape_lists(read_table(spark, data_dir, "ranking_pages"))
    with_previous = lists.filter(array_size("tickers") > 0).withColumns(
        {
            "previous_date": lag("run_date").over(run_window),
            "previous": lag("tickers").over(run_window),
        }
    )

    def get_position(tickers_col: str) -> Column:
        return nullifzero(array_position(tickers_col, col("ticker"))).cast("int")

    old = col("old_position")
    new = col("new_position")
    change = (
        when(old.isNull(), "entered")
        .when(new.isNull(), "left")
        .when(new < old, "up")
        .when(new > old, "down")
    )
    return (
        with_previous.withColumn("ticker", explode(array_union("tickers", "previous")))
        .withColumn("old_position", get_position("previous"))
        .withColumn("new_position", get_position("tickers"))
        .select(*RUN_KEYS, "ticker", "previous_date", old, new, change.alias("change"))
        .filter(~old.eqNullSafe(new))
    )


def movers_streaks(spark: SparkSession, data_dir: str, min_runs: int = 2) -> DataFrame:
    """Find tickers in one of a board's movers rankings for at least ``min_runs`` consecutive runs.

    A run that lacks the ranking neither extends nor ends a streak.
    """
    latest = get_latest_responses(
        read_table(spark, data_dir, "movers_responses"), RUN_KEYS
    )
    payloads = with_payload(latest.filter(no_error_status()))
    run_number = row_number().over(
        Window.partitionBy("board_id", "category").orderBy("run_date")
    )
    lists = rankings(payloads).select(
        *RUN_KEYS, "category", col("items.ticker").alias("tickers")
    )
    entries = lists.withColumn("number", run_number).select(
        "*", posexplode("tickers").alias("index", "ticker")
    )
    streak_keys = ["board_id", "category", "ticker"]
    return (
        with_streak(entries.dropna(subset="ticker"), streak_keys, "number")
        .groupBy(*streak_keys, "streak")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            (F.max("number") - F.min("number") + 1).alias("runs"),
            (F.min("index") + 1).alias("best_position"),
        )
        .filter(col("runs") >= min_runs)
        .drop("streak")
    )
