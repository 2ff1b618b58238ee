"""Daily market breadth, top movers and per-ticker market beta."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    var_pop,
)

from stockflow.feeds.history import daily_closes, read_daily_returns, ticker_date_window
from stockflow.feeds.movers import CATEGORIES
from stockflow.functions.prices import correlation
from stockflow.operators.latest import top_n_per_key
from stockflow.operators.median import exact_medians_by_period
from stockflow.schemas import PRICE_TYPE
from stockflow.workspace import materialize


def market_breadth(spark: SparkSession, data_dir: str, lookback: int = 20) -> DataFrame:
    """Compute advancers, decliners, the advance-decline line and new highs and lows per session."""
    ticker_window = ticker_date_window()
    lookback_window = ticker_window.rowsBetween(-lookback, -1)
    close = col("close_price")
    previous_close = col("previous_close")
    has_full_lookback = row_number().over(ticker_window) > lookback
    high_low_flags = {
        "new_high": has_full_lookback & (close > F.max(close).over(lookback_window)),
        "new_low": has_full_lookback & (close < F.min(close).over(lookback_window)),
    }
    sessions = (
        daily_closes(spark, data_dir)
        .withColumns(high_low_flags)
        .filter(previous_close.isNotNull())
        .groupBy("bar_date")
        .agg(
            count_if(close > previous_close).alias("advancers"),
            count_if(close < previous_close).alias("decliners"),
            count_if(close == previous_close).alias("unchanged"),
            count_if("new_high").alias("new_highs"),
            count_if("new_low").alias("new_lows"),
        )
    )
    # An unpartitioned window is safe here because only one row per session remains.
    advance_decline_line = F.sum(col("advancers") - col("decliners")).over(
        Window.orderBy("bar_date")
    )
    return sessions.withColumn("advance_decline_line", advance_decline_line)


def daily_top_movers(spark: SparkSession, data_dir: str, length: int = 20) -> DataFrame:
    """Return the top gainers, top losers and most traded tickers for each stored session."""
    previous_close = col("previous_close")
    change = (col("close_price") - previous_close).cast(PRICE_TYPE)
    price_changes = (
        daily_closes(spark, data_dir)
        .filter(previous_close.isNotNull())
        .select(
            "bar_date",
            "ticker",
            col("close_price").alias("price"),
            change.alias("change_amount"),
            (F.round(change / previous_close, 6) * 100)
            .cast("decimal(28,4)")
            .alias("change_percent"),
            "volume",
        )
    )
    metrics = (col("change_percent"), -col("change_percent"), col("volume"))
    category_metrics = [
        struct(
            lit(category).alias("category"), metric.cast("decimal(28,4)").alias("merit")
        )
        for category, metric in zip(CATEGORIES, metrics)
    ]
    candidates = price_changes.select("*", inline(array(*category_metrics))).filter(
        col("merit") > 0
    )
    # Sort as doubles first: they resolve nearly every comparison, much faster than wide decimals.
    order_by = (col("merit").cast("double").desc(), desc("merit"), "ticker")
    ranked = top_n_per_key(candidates, ["bar_date", "category"], length, *order_by)
    return ranked.select("bar_date", "category", "position", *price_changes.columns[1:])


def market_beta(spark: SparkSession, data_dir: str, min_days: int = 30) -> DataFrame:
    """Compute each ticker's OLS beta, alpha and correlation against the median market return."""
    returns = materialize(read_daily_returns(spark, data_dir))
    daily_medians = exact_medians_by_period(returns, ["bar_date"], "daily_return")
    ticker_return = col("daily_return")
    market_return = col("median")
    beta = try_divide(covar_pop(ticker_return, market_return), var_pop(market_return))
    return (
        returns.join(broadcast(daily_medians), "bar_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("days"),
            beta.alias("beta"),
            (avg(ticker_return) - beta * avg(market_return)).alias("alpha"),
            correlation(ticker_return, market_return).alias("correlation"),
        )
        .filter(col("days") >= min_days)
    )
