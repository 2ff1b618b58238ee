"""Model tests covering held-out performance, look-ahead bias and degenerate input."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    date_add,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    when,
    xxhash64,
)

from stockflow.feeds import history, news
from stockflow.feeds.mentions import aggregate_daily_sentiment
from stockflow.functions.sentiment import LABELS
from stockflow.models.bad_ticks import bad_tick_detector, score_ticks
from stockflow.models.direction import backtest_direction, next_day_direction_model
from stockflow.models.headlines import backtest_headlines, headline_sentiment_model
from stockflow.models.peers import cluster_tickers, ticker_behavior_clusters
from stockflow.models.themes import NO_THEME, news_theme_discovery
from stockflow.models.volume import backtest_volume, volume_forecast_model
from stockflow.sources.tables import read_table
from tests.comparison import get_expected_frame
from tests.tables import (
    MONDAY,
    article,
    timestamp_at,
    write_input_tables,
    news_payload,
    row_counts,
)

CUTOFF = date(2023, 12, 1)

# Invariants that every row of each model's output must satisfy.
SANITY_CHECKS = {
    next_day_direction_model: "probability BETWEEN 0 AND 1",
    volume_forecast_model: "forecast > 0 AND forecast < double('inf')",
    headline_sentiment_model: f"predicted IN {LABELS}",
    ticker_behavior_clusters: "cluster BETWEEN 0 AND 3",
    bad_tick_detector: "score >= 0 AND suspect = (reason IS NOT NULL)",
    news_theme_discovery: "share > 0 AND share <= 1 AND theme <> ''",
}


@pytest.mark.parametrize("model", [next_day_direction_model, volume_forecast_model])
@pytest.mark.parametrize("days_before", [0, 2, 5])
def test_short_constant_history_produces_valid_predictions(
    spark, tmp_path, model, days_before
):
    days = [CUTOFF + timedelta(n) for n in range(-days_before, 3)]
    bars = [("A", day, *[Decimal(1)] * 4, 10, timestamp_at(MONDAY)) for day in days]
    predictions_df = model(spark, write_input_tables(tmp_path, daily_bars=bars))
    assert set(
        row_counts(predictions_df.selectExpr(f"{SANITY_CHECKS[model]} AS sane"))
    ) == {(True,)}


def test_direction_model_learns_synthetic_sentiment_signal(spark, tmp_path):
    rng = random.Random(1)
    price = Decimal(100)
    bars = []
    mentions = []
    for day in (CUTOFF + timedelta(n) for n in range(-80, 30)):
        bars += [("A", day, *[price] * 4, None, timestamp_at(day))] * 2
        step = rng.choice([-1, 1])
        mentions += [
            ("A", day, LABELS[2 + 2 * step], timestamp_at(day)),
            (None, day, None, timestamp_at(day)),
        ]
        price += step
    data_dir = write_input_tables(tmp_path, daily_bars=bars, news_sentiment=mentions)
    outcomes_df = next_day_direction_model(spark, data_dir).selectExpr(
        "went_up = (probability > 0.5) ok"
    )
    assert row_counts(outcomes_df) == {(True,): 29, (None,): 1}


def test_volume_forecast_smooths_stationary_noise(spark, tmp_path):
    rng = random.Random(1)
    bars = [
        (
            ticker,
            CUTOFF + timedelta(n),
            *[None] * 4,
            scale * rng.randrange(50, 200),
            timestamp_at(MONDAY),
        )
        for ticker, scale in {"SMALL": 1, "LARGE": 10**9, "HALTED": 0}.items()
        for n in range(-200, 100)
    ]
    bars_df = history.daily_bars(spark, write_input_tables(tmp_path, daily_bars=bars))
    backtest = backtest_volume(bars_df, CUTOFF)
    assert row_counts(backtest.predictions, "ticker") == {
        ("SMALL",): 100,
        ("LARGE",): 100,
    }
    assert backtest.metrics["error"] < 0.8 * backtest.metrics["baseline_error"]


def test_headline_model_trains_on_earlier_articles_and_full_summaries(spark, tmp_path):
    def make_article(article_id, timestamp, label):
        summary = "filler " * 2_000 + f"cue{article_id % 5}"
        fields = {
            "time_published": timestamp,
            "overall_sentiment_label": label,
            "summary": summary,
        }
        return article(str(article_id), title="", **fields)

    train_articles = [
        make_article(n, "20240304T090000", LABELS[n % 5]) for n in range(20)
    ]
    mislabeled_articles = [
        make_article(n, "20240305T000000", [None, "Neutral"][n % 2])
        for n in range(20, 120)
    ]
    response = (
        1,
        "A",
        timestamp_at(MONDAY),
        200,
        news_payload(*train_articles, *mislabeled_articles),
    )
    predictions_df = headline_sentiment_model(
        spark, write_input_tables(tmp_path, news_responses=[response])
    )
    expected = {(str(n), LABELS[n % 5]): 1 for n in range(20, 120)}
    assert row_counts(predictions_df, "url", "predicted") == expected


def test_headline_model_learns_rare_terms_in_large_vocabulary(spark):
    labels = lit(list(LABELS))[col("id") % 5]
    filler_start = floor(col("id") / 5) * 100_000
    filler = array_join(sequence(filler_start, filler_start + 99_999), " ")
    articles_df = spark.range(20).select(
        col("id").cast("string").alias("url"),
        concat(lit("cue"), col("id") % 5).alias("title"),
        when(col("id") < 15, filler).alias("summary"),
        labels.alias("overall_sentiment_label"),
        date_add(lit(CUTOFF), col("id").cast("int") - 15).alias("published_at"),
    )
    backtest = backtest_headlines(articles_df, CUTOFF)
    assert (backtest.model.count(), backtest.metrics) == (300_005, {"accuracy": 1})


def test_direction_model_beats_random_baseline(spark, sample_dir):
    sentiment_df = aggregate_daily_sentiment(
        read_table(spark, sample_dir(0.1), "news_sentiment")
    )
    backtest = backtest_direction(
        history.daily_closes(spark, sample_dir(0.1)), sentiment_df, CUTOFF
    )
    labeled = backtest.predictions.dropna().toPandas()
    ranks = labeled.probability.rank()[labeled.went_up]
    n_pos = labeled.went_up.sum()
    auc = (ranks.sum() - n_pos * (n_pos + 1) / 2) / (n_pos * (len(labeled) - n_pos))
    assert auc >= 0.53
    assert backtest.metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)
    closes = get_expected_frame("daily_closes", sample_dir(0.1), "bar_date")
    assert backtest.predictions.count() == (closes.bar_date >= CUTOFF).sum()


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_volume_forecast_beats_naive_baseline(spark, sample_dir, scale):
    backtest = backtest_volume(history.daily_bars(spark, sample_dir(scale)), CUTOFF)
    predictions = backtest.predictions.toPandas()
    error, baseline_error = (
        np.sqrt(np.mean(np.log(forecast / predictions.volume) ** 2))
        for forecast in (predictions.forecast, predictions.previous_volume)
    )
    assert error <= 0.92 * baseline_error
    assert backtest.metrics == pytest.approx(
        {"error": error, "baseline_error": baseline_error}
    )


@pytest.mark.parametrize(("scale", "margin"), [(0.01, 0.08), (0.1, 0.2)])
def test_headline_model_beats_majority_class_baseline(spark, sample_dir, scale, margin):
    responses_df = news.read_news(spark, sample_dir(scale))
    articles_df = news.get_latest_articles(
        responses_df, "title", "summary", "overall_sentiment_label"
    )
    backtest = backtest_headlines(articles_df, date(2024, 3, 5))
    predictions = backtest.predictions.dropna().toPandas()
    accuracy = (predictions.label == predictions.predicted).mean()
    assert accuracy >= predictions.label.value_counts(normalize=True).max() + margin
    assert backtest.metrics["accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_ticker_clusters_explain_at_least_half_of_variance(spark, sample_dir, scale):
    clusters = (
        ticker_behavior_clusters(spark, sample_dir(scale))
        .toPandas()
        .set_index("ticker")
    )
    features = clusters[["typical_move", "log_volume"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(clusters.cluster).transform("mean")
    assert set(clusters.cluster) == {0, 1, 2, 3}
    assert (residuals.values**2).sum() <= (scaled.values**2).sum() / 2

    columns = "ticker, bar_date, close_price::DOUBLE AS price, volume"
    bars = get_expected_frame(
        "current_daily_bars", sample_dir(scale), columns
    ).sort_values("bar_date")
    bars_by_ticker = bars.query("price > 0 and volume > 0").groupby("ticker")
    expected = {
        ticker: (rows.price.pct_change().abs().median(), np.log(rows.volume).mean())
        for ticker, rows in bars_by_ticker
        if len(rows) > 20
    }
    assert set(clusters.index) == set(expected)
    np.testing.assert_allclose(
        features.loc[list(expected)], list(expected.values()), rtol=1e-9
    )


@pytest.mark.parametrize("distinct_points", [1, 2, 4])
def test_assigns_identical_points_to_same_cluster(spark, distinct_points):
    points = [(str(n), 0.01, float(min(n, distinct_points - 1))) for n in range(40)]
    features_df = spark.createDataFrame(
        points, ["ticker", "typical_move", "log_volume"]
    )
    assignments = row_counts(cluster_tickers(features_df), "log_volume", "cluster")
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == distinct_points
    )


def test_flags_price_spikes_but_not_level_shifts(spark, tmp_path):
    prices = [100 + Decimal(n % 3) / 10 + (30 if n >= 70 else 0) for n in range(100)]
    spikes = {0: 10, 20: Decimal("0.1"), 40: Decimal("1.05"), 99: 10}
    bars = [
        (
            "A",
            timestamp_at(MONDAY, n),
            *[price * spikes.get(n, 1)] * 4,
            10,
            timestamp_at(MONDAY, 200),
        )
        for n, price in enumerate(prices)
    ]
    flagged_df = bad_tick_detector(
        spark, write_input_tables(tmp_path, minute_bars=bars)
    ).where("suspect")
    expected = {(timestamp_at(MONDAY, n), "price_spike") for n in spikes}
    assert set(row_counts(flagged_df, "bar_time", "reason")) == expected


def test_anomaly_score_is_stable_with_one_extra_bar(spark, tmp_path):
    def make_bars(ticker, count, bar_range):
        base_price = Decimal(100)
        highs = [Decimal(101 if n == 9 else 100 + bar_range) for n in range(count)]
        prices = enumerate((base_price, high, base_price, base_price) for high in highs)
        return [
            (ticker, timestamp_at(MONDAY, n), *ohlc, 1, timestamp_at(MONDAY))
            for n, ohlc in prices
        ]

    bars = (
        make_bars("A", 29, 1 / 16)
        + make_bars("B", 30, 1 / 16)
        + make_bars("WILD", 99, 2)
    )
    scored_df = bad_tick_detector(spark, write_input_tables(tmp_path, minute_bars=bars))
    max_scores = dict(scored_df.groupBy("ticker").max("score").collect())
    assert max_scores["A"] == pytest.approx(max_scores["B"], rel=0.05)


def test_detects_injected_bad_ticks_with_few_false_positives(spark, sample_dir):
    # Corrupt about 1 in 200 bars by setting the high and close to 20% above the original high.
    is_corrupted = xxhash64("ticker", "bar_time") % 200 == 0
    inflated_price = when(is_corrupted, col("high_price") * Decimal("1.2"))
    is_valid = ~greatest(*history.bar_defect_conditions().values())
    bars_df = history.minute_bars(spark, sample_dir(0.01)).where(is_valid)
    bars_df = bars_df.withColumns(
        {c: coalesce(inflated_price, c) for c in ("high_price", "close_price")}
    )
    flag_rates = dict(
        score_ticks(bars_df)
        .groupBy(is_corrupted)
        .agg(expr("avg(int(suspect))"))
        .collect()
    )
    assert flag_rates[True] >= 0.95 and flag_rates[False] <= 0.005


def run_theme_discovery(spark, data_dir, headlines):
    responses = [
        (
            n,
            ticker,
            timestamp_at(MONDAY),
            200,
            news_payload(article(f"u{n}", ticker, title=title)),
        )
        for n, (ticker, title) in enumerate(headlines)
    ]
    return news_theme_discovery(
        spark, write_input_tables(data_dir, news_responses=responses)
    ).collect()


@pytest.mark.parametrize("planted", [range(2), range(4), range(10), [0, 0, 0, 1, 2]])
def test_theme_discovery_recovers_synthetic_themes(spark, tmp_path, planted):
    rng, headlines = random.Random(4), []
    for n in range(400):
        theme = planted[n % len(planted)]
        ticker = f"T{theme}{rng.randrange(3)}"
        noise = (f"noise{rng.randrange(200)}" for _ in range(3))
        words = [
            "company",
            ticker,
            *(f"{letter}word{theme}" for letter in "abc"),
            *noise,
        ]
        headlines.append((ticker, " ".join(words)))

    correct_theme_shares = defaultdict(float)
    for row in run_theme_discovery(spark, tmp_path, headlines):
        if set(row.theme.split()) >= {
            f"{letter}word{row.ticker[1]}" for letter in "abc"
        }:
            correct_theme_shares[row.ticker] += row.share
    assert sum(share >= 0.9 for share in correct_theme_shares.values()) == 3 * len(
        set(planted)
    )


@pytest.mark.parametrize("articles", [10, 450])
def test_theme_discovery_counts_all_articles_per_ticker(spark, tmp_path, articles):
    titles = [" ".join(f"w{n // 3}x{i}" for i in range(40)) for n in range(articles)]
    headlines = [(f"T{n % 150}", title) for n, title in enumerate(titles)]
    article_counts = Counter()
    for row in run_theme_discovery(spark, tmp_path, [*headlines, ("MUTE", "and the")]):
        article_counts[row.ticker, row.theme == NO_THEME] += row.articles
    assert article_counts == Counter(
        [("MUTE", True), *((ticker, False) for ticker, _ in headlines)]
    )
