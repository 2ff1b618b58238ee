"""Portfolio analytics: news sentiment strategy backtest and watch list value at risk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    date_add,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    product,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from stockflow.feeds import history
from stockflow.feeds.mentions import score_mentions
from stockflow.functions.prices import relative_change
from stockflow.operators.skew import find_skewed_keys, salted_join
from stockflow.schemas import RUN_KEYS
from stockflow.sources.tables import distinct_dates, read_table
from stockflow.sources.ticker_lists import parse_list_entries
from stockflow.workspace import materialize, materialize_all

# Kept low because each holding is joined with its ticker's full return history.
_HOLDINGS_PER_TASK = 2_000

# Approximate cap on returns aggregated per task, which also bounds its aggregation state.
_RETURNS_PER_TASK = 2_000_000


def _compute_sentiment_signals(store: DataFrame, days: int) -> DataFrame:
    """Sum sentiment scores per ticker and ``bar_date`` over a trailing window of ``days`` days.

    Only news loaded before 16:00 on ``bar_date`` is included.
    """
    available_date = (col("loaded_at") + expr("INTERVAL 8 HOURS")).cast("date")
    start = greatest("news_date", available_date)
    end = date_add("news_date", days - 1)
    return (
        score_mentions(store)
        .filter((col("score") != 0) & (start <= end))
        .groupBy("ticker", start.alias("first"), end.alias("last"))
        .agg(F.sum("score").alias("score"))
        .withColumn("bar_date", explode(sequence("first", "last")))
        .groupBy("ticker", "bar_date")
        .agg(F.sum("score").alias("signal"))
    )


def sentiment_strategy_backtest(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Backtest a long/short news sentiment strategy and return the results per trading session.

    Half of the capital is long positive-sentiment tickers and half is short negative-sentiment
    tickers, equally weighted within each side. Signals use only news loaded before the close.
    A position with no closing price in the next session earns zero and is liquidated then.
    """
    closes = history.daily_bars(spark, data_dir).filter(
        history.all_positive("close_price")
    )
    signals = _compute_sentiment_signals(
        read_table(spark, data_dir, "news_sentiment"), days
    )
    bars = closes.join(signals, ["ticker", "bar_date"], "left")
    bars = materialize(bars.select("ticker", "bar_date", "close_price", "signal"))

    # With one row per trading day, sessions are small enough to sort in one task and broadcast.
    by_date = Window.orderBy("bar_date")
    w = history.ticker_date_window()
    signal = col("signal")
    weight = col("weight")
    session = col("session")
    sessions = (
        bars.groupBy("bar_date")
        .agg(count_if(signal > 0).alias("longs"), count_if(signal < 0).alias("shorts"))
        .withColumn("session", row_number().over(by_date))
    )
    weights = when(signal > 0, 0.5 / col("longs")).when(
        signal < 0, -0.5 / col("shorts")
    )
    prev_weight = when(
        lag(session).over(w) == session - 1, lag(weight).over(w)
    ).otherwise(0.0)
    next_close = when(lead(session).over(w) == session + 1, lead("close_price").over(w))
    weighted_return = weight * relative_change(col("next_close"), col("close_price"))
    session_totals = (
        bars.join(broadcast(sessions), "bar_date")
        .withColumn("weight", weights.otherwise(0.0))
        .withColumns({"held": prev_weight, "next_close": next_close})
        .groupBy("bar_date", "longs", "shorts")
        .agg(
            coalesce(F.sum(weighted_return), lit(0.0)).alias("next_return"),
            F.sum(F.abs(weight - col("held"))).alias("traded"),
            F.sum(when(isnull("next_close"), F.abs(weight)).otherwise(0.0)).alias(
                "lapsing"
            ),
        )
    )
    return (
        session_totals.withColumn(
            "turnover", col("traded") + lag("lapsing", 1, 0.0).over(by_date)
        )
        .withColumn("equity", product(1 + col("next_return")).over(by_date))
        .withColumn("next_date", lead("bar_date").over(by_date))
        .dropna(subset="next_date")
        .select("bar_date", "longs", "shorts", "next_return", "turnover", "equity")
    )


def watch_list_value_at_risk(
    spark: SparkSession, data_dir: str, confidences: Sequence[int] = (95, 99)
) -> DataFrame:
    """Compute one-day historical value at risk for each equally weighted watch list.

    Only returns before the run date are used. ``value_at_risk`` is the smallest of the worst
    (100 - ``confidence``) percent of daily losses, and ``expected_shortfall`` is their mean.
    A holding's missing daily returns are treated as zero.
    """
    returns, entries = materialize_all(
        history.read_daily_returns(spark, data_dir),
        parse_list_entries(read_table(spark, data_dir, "watch_lists")).distinct(),
    )
    dates = distinct_dates(returns, "bar_date")
    series = sort_array(collect_list(struct("bar_date", "daily_return"))).alias(
        "series"
    )
    histories = returns.groupBy("ticker").agg(series)
    histories = histories.select("ticker", "series.bar_date", "series.daily_return")
    skewed_keys = find_skewed_keys(entries, ["ticker"], _HOLDINGS_PER_TASK)
    num_partitions = entries.count() * len(dates) // _RETURNS_PER_TASK + 1
    portfolios = (
        salted_join(entries, histories, ["ticker"], hot=skewed_keys)
        # Without repartitioning, every task would hold partial sums for most lists and days.
        .repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism), *RUN_KEYS
        )
        .select(
            *RUN_KEYS, "daily_return", posexplode("bar_date").alias("number", "day")
        )
        .filter(col("day") < col("run_date"))
        .groupBy(*RUN_KEYS, "day")
        .agg(
            F.sum(get("daily_return", "number")).alias("gain"),
            count_if(col("number") == 0).alias("new"),
        )
        .groupBy(*RUN_KEYS)
        .agg(F.sum("new").alias("holdings"), collect_list("gain").alias("gains"))
    )
    calendar = lit(dates).cast("array<date>")
    num_days = size(F.filter(calendar, lambda day: day < col("run_date")))
    zeros = array_repeat(lit(0.0), num_days - size("gains"))
    tail_size = ceil((100 - col("confidence")) * col("days") / 100).cast("int")
    tail_returns = F.slice("gains", 1, tail_size)
    holdings = col("holdings")
    total_tail_loss = aggregate(tail_returns, lit(0.0), lambda acc, x: acc - x)
    return (
        portfolios.withColumns(
            {"days": num_days, "gains": sort_array(concat("gains", zeros))}
        )
        .withColumn("confidence", explode(lit(list(confidences))))
        .select(
            *RUN_KEYS,
            "confidence",
            holdings,
            col("days").cast("bigint"),
            ((0 - array_max(tail_returns)) / holdings).alias("value_at_risk"),
            (total_tail_loss / tail_size / holdings).alias("expected_shortfall"),
        )
    )
