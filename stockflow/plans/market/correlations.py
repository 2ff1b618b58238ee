"""Pairwise correlations of daily ticker returns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    sha1,
    sort_array,
    struct,
    transform,
    unix_date,
)

from stockflow.feeds.history import read_daily_returns
from stockflow.functions.prices import correlation
from stockflow.operators.cooccurrence import count_shared_groups
from stockflow.operators.similarity import find_correlated_pairs
from stockflow.operators.skew import repartition_by_hash, find_skewed_keys, salted_join
from stockflow.sources.tables import read_table
from stockflow.sources.ticker_lists import parse_list_entries
from stockflow.workspace import materialize

# Each pair is joined to two full series, so limit the number of a ticker's pairs per task.
_PAIRS_PER_TASK = 20_000

_PAIR_COLUMN_NAMES = {"a": "ticker_a", "b": "ticker_b"}


def _build_return_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one row per ticker with date-ordered ``returns`` and their epoch ``days``."""
    point = struct(
        unix_date("bar_date").alias("days"), col("daily_return").alias("returns")
    )
    points = sort_array(collect_list(point)).alias("points")
    series = read_daily_returns(spark, data_dir).groupBy("ticker").agg(points)
    return materialize(series.select("ticker", "points.days", "points.returns"))


def _pad_returns_to_calendar_days() -> Column:
    """Pad ``returns`` with nulls for missing days so that two series can be aligned by offset."""

    def pad_gap(value: Column, index: Column) -> Column:
        missing_days = coalesce(get("days", index) - get("days", index - 1) - 1, lit(0))
        return array_append(array_repeat(lit(None).cast("double"), missing_days), value)

    return flatten(transform("returns", pad_gap))


def watch_list_correlations(
    spark: SparkSession, data_dir: str, min_days: int = 30
) -> DataFrame:
    """Correlate the returns of tickers that share a watch list, over days when both have a return.

    Duplicate lists and tickers with insufficient history are dropped before generating pairs.
    Each distinct pair is then joined once to its two series, rather than once per list and day.
    """
    series = _build_return_series(spark, data_dir).filter(
        array_size("days") >= min_days
    )
    lists = read_table(spark, data_dir, "watch_lists").select("body").distinct()
    entries = parse_list_entries(lists.withColumn("group", sha1("body")))
    members = entries.join(series, "ticker", "left_semi").withColumnRenamed(
        "ticker", "item"
    )
    pairs = materialize(
        count_shared_groups(materialize(members.distinct())).select("a", "b")
    )

    padded_series = series.select(
        "ticker", col("days")[0], _pad_returns_to_calendar_days()
    )
    joined = repartition_by_hash(pairs, "a", "b")
    for side in "ab":
        side_series = padded_series.toDF(side, f"start_{side}", f"returns_{side}")
        joined = salted_join(
            joined,
            side_series,
            [side],
            hot=find_skewed_keys(pairs, [side], _PAIRS_PER_TASK),
        )
    return (
        joined.select("*", posexplode("returns_a").alias("index", "x"))
        .withColumn(
            "y", get("returns_b", col("index") + col("start_a") - col("start_b"))
        )
        .dropna(subset=["x", "y"])
        .groupBy("a", "b")
        .agg(
            count("*").alias("days"),
            correlation(col("x"), col("y")).alias("correlation"),
        )
        .filter(col("days") >= min_days)
        .withColumnsRenamed(_PAIR_COLUMN_NAMES)
    )


def approx_correlated_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, min_days: int = 60
) -> DataFrame:
    """Search the whole market for pairs with a return correlation of at least ``threshold``.

    A ticker's missing return for a session is treated as zero.
    """
    series = _build_return_series(spark, data_dir)
    sessions = series.select(explode("days").alias("day")).distinct()
    axis = sorted(row.day for row in sessions.collect())
    candidates = series.filter(array_size("days") >= min_days).toDF(
        "id", "positions", "values"
    )
    return find_correlated_pairs(candidates, axis, threshold).withColumnsRenamed(
        _PAIR_COLUMN_NAMES
    )
