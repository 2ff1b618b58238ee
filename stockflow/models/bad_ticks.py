"""Detect bad ticks (feed errors) in minute bars.

A real price move persists, so its bar lies between the preceding and following price levels. A
bad tick deviates from both. The baseline for this deviation, or excursion, is estimated per ticker.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
)

from stockflow.feeds import history
from stockflow.operators.skew import find_skewed_keys, salted_join
from stockflow.schemas import PRICE_COLUMNS
from stockflow.workspace import materialize

# Quantile of a ticker's excursions used as its baseline.
_BASELINE_QUANTILE = 0.9

# Weight of the market baseline, in bars. Shrinking toward it keeps bad ticks from dominating the
# baseline of a ticker with few bars.
_MARKET_BARS = 30

# Prices are quoted in cents, so a move of one cent is always normal.
_CENT = 0.01


def _median_of_three(a: Column, b: Column, c: Column) -> Column:
    return greatest(least(a, b), least(greatest(a, b), c))


def _compute_excursions(bars: DataFrame) -> DataFrame:
    """Compute each bar's log-ratio excursion beyond adjacent price levels and flag any defect."""
    open_price, high, low, close = (
        when(col(c) > 0, col(c).cast("double")) for c in PRICE_COLUMNS
    )
    defects = (
        when(condition, name)
        for name, condition in history.bar_defect_conditions().items()
    )
    bar_stats = bars.select(
        "ticker",
        "bar_time",
        "close_price",
        close.alias("close"),
        greatest(open_price, high, low, close).alias("top"),
        least(open_price, high, low, close).alias("bottom"),
        _median_of_three(open_price, high, low).alias("middle"),
        coalesce(*defects).alias("defect"),
    )
    day_window = Window.partitionBy("ticker", "bar_date").orderBy("bar_time")
    offset_closes = {
        f"close{n:+}": lead("close", n).over(day_window) for n in (-3, -2, -1, 1, 2, 3)
    }

    def estimate_level(direction: int) -> Column:
        # At day boundaries, fall back to the opposite direction, then to the bar's middle price.
        def coalesce_closes(*offsets: int) -> Column:
            return coalesce(*(f"close{direction * n:+}" for n in offsets), "middle")

        return _median_of_three(
            coalesce_closes(1, -1), coalesce_closes(2), coalesce_closes(3, -2)
        )

    upward = log(col("top") / greatest("before", "after"))
    downward = log(least("before", "after") / col("bottom"))
    return (
        history.with_bar_date(bar_stats)
        .withColumns(offset_closes)
        .withColumns({"before": estimate_level(-1), "after": estimate_level(1)})
        .select(
            "ticker",
            "bar_time",
            "close_price",
            ((col("before") + col("after")) / 2).alias("expected_price"),
            greatest(upward, downward, lit(0.0)).alias("excursion"),
            "defect",
        )
    )


def score_ticks(bars: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Compute each current minute bar's ``score``: its excursion divided by its ticker's baseline.

    A bar is ``suspect`` if its score is at least ``threshold`` or it fails a validity check;
    ``reason`` records which.
    """
    excursions = materialize(_compute_excursions(bars))
    quantile = percentile_approx("excursion", _BASELINE_QUANTILE, 1_000)
    ticker_stats = excursions.groupBy("ticker").agg(
        quantile.alias("norm"), count("*").alias("bars")
    )
    baselines = materialize(ticker_stats)
    bars = col("bars")
    market_baseline = (
        baselines.agg(percentile_approx("norm", _BASELINE_QUANTILE)).first()[0] or 0.0
    )

    smoothed_baseline = (bars * col("norm") + _MARKET_BARS * market_baseline) / (
        bars + _MARKET_BARS
    )
    baseline = greatest(smoothed_baseline, _CENT / col("expected_price"))
    reason = coalesce("defect", when(col("score") >= threshold, "price_spike"))
    skewed_keys = find_skewed_keys(baselines, ["ticker"], counted_in="bars")
    return (
        salted_join(excursions, baselines, ["ticker"], hot=skewed_keys)
        .withColumn("score", coalesce(try_divide("excursion", baseline), lit(0.0)))
        .withColumns({"suspect": reason.isNotNull(), "reason": reason})
        .drop("excursion", "defect", "norm", "bars")
    )


def bad_tick_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored minute bar, and flag those that are probably feed errors."""
    return score_ticks(history.minute_bars(spark, data_dir))
