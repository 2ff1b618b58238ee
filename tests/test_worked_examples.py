"""Test reports on small synthetic tables against manually calculated results."""

from datetime import timedelta
from decimal import Decimal

import pytest

from stockflow.catalog import REPORTS
from tests.tables import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    article,
    timestamp_at,
    write_input_tables,
    movers_payload,
    news_payload,
    ranking_page,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        return sorted(
            map(
                tuple,
                REPORTS[name](spark, write_input_tables(tmp_path, **tables)).collect(),
            )
        )

    return run_report


def day(offset):
    return MONDAY + timedelta(offset)


def bar(ticker, time, close, volume=1, high=None, low=None, loaded=0):
    prices = (close, high or close, low or close, close)
    prices = (None if price is None else Decimal(price) for price in prices)
    return (ticker, time, *prices, volume, timestamp_at(WEDNESDAY, loaded))


def closes(ticker, *prices):
    return [bar(ticker, day(n), price) for n, price in enumerate(prices)]


def test_max_drawdown(report):
    bars = closes("TIE", 10, 10, 5, None, 10, 20, 10) + closes("UP", 1, 0, 1, 2)
    bars += closes("LOW", 8, 9) + [bar("LOW", day(1), 6, loaded=1)]
    assert report("max_drawdown", daily_bars=bars) == [
        ("LOW", 0.25, day(0), day(1), None),
        ("TIE", 0.5, day(1), day(2), day(4)),
        ("UP", 0, None, None, None),
    ]


def test_market_beta(report):
    # Returns for A and B alternate between 1 and -1/2. Two flat tickers halve the median return.
    volatile_prices = [1, 2] * 15 + [1]
    bars = (
        closes("A", *volatile_prices)
        + closes("B", *volatile_prices)
        + closes("C", *[3] * 31)
    )
    bars += closes("SHORT", *[3] * 30) + closes("LATE", *[None] * 29, 3, 3)
    expected_volatile = [
        pytest.approx((ticker, 30, 2, 0, 1), abs=1e-12) for ticker in "AB"
    ]
    assert report("market_beta", daily_bars=bars) == [
        *expected_volatile,
        ("C", 30, 0, 0, None),
    ]


def test_session_vwap(report):
    bars = [
        bar("A", timestamp_at(MONDAY), 9, volume=1, high=12, low=9),
        bar("A", timestamp_at(MONDAY, 1), 99, volume=0),
        bar("A", timestamp_at(MONDAY, 2), 6, volume=3),
        bar("A", timestamp_at(TUESDAY), 5, volume=2),
    ]
    assert report("session_vwap", minute_bars=bars * 2) == [
        ("A", timestamp_at(MONDAY), 1, 12, 9, 10),
        ("A", timestamp_at(MONDAY, 2), 4, 12, 6, 7),
        ("A", timestamp_at(TUESDAY), 2, 5, 5, 5),
    ]


def test_volume_spikes(report):
    def make_bars(ticker, baseline_count, last_volume):
        baseline_bars = [
            bar(ticker, timestamp_at(MONDAY, n), 1, [10, 12][n % 2])
            for n in range(baseline_count)
        ]
        return [
            *baseline_bars,
            bar(ticker, timestamp_at(MONDAY, 99), 1, 0),
            bar(ticker, timestamp_at(TUESDAY), 1, last_volume),
        ]

    bars = (
        make_bars("ON", 30, 55)
        + make_bars("BELOW", 30, 54)
        + make_bars("YOUNG", 29, 999)
    )
    assert report("volume_spikes", minute_bars=bars) == [
        ("ON", timestamp_at(TUESDAY), 55, 11, 5)
    ]


def test_news_price_reaction(report):
    news_article = article(
        "u", "A", "A", "QUIET", "STALE", time_published="20240305T100000"
    )
    bars = [
        bar("A", timestamp_at(TUESDAY, n), price)
        for n, price in {-2: 7, -1: 8, 29: 10, 30: 99}.items()
    ]
    bars += [
        bar("QUIET", timestamp_at(MONDAY, -1), 4),
        bar("STALE", timestamp_at(MONDAY, -2), 4),
    ]
    responses = [
        (n, "A", timestamp_at(TUESDAY), 200, news_payload(news_article)) for n in (1, 2)
    ]
    assert report(
        "news_price_reaction", minute_bars=bars, news_responses=responses
    ) == [
        ("u", "A", timestamp_at(TUESDAY), 8, 10, 0.25),
        ("u", "QUIET", timestamp_at(TUESDAY), 4, None, None),
    ]


def test_ranking_changes(report):
    pages = [
        (
            1,
            1,
            MONDAY,
            timestamp_at(MONDAY),
            200,
            ranking_page("SAME", "A", "B", "GONE"),
        ),
        (2, 1, TUESDAY, timestamp_at(TUESDAY), 503, ranking_page("X")),
        (3, 1, WEDNESDAY, timestamp_at(WEDNESDAY), 200, ranking_page("OUTDATED")),
        (
            4,
            1,
            WEDNESDAY,
            timestamp_at(WEDNESDAY),
            200,
            ranking_page("SAME", "B", "B", "A", "NEW"),
        ),
    ]
    assert report("ranking_changes", ranking_pages=pages) == [
        (1, WEDNESDAY, "A", MONDAY, 2, 4, "down"),
        (1, WEDNESDAY, "B", MONDAY, 3, 2, "up"),
        (1, WEDNESDAY, "GONE", MONDAY, 4, None, "left"),
        (1, WEDNESDAY, "NEW", MONDAY, None, 5, "entered"),
    ]


def test_intraday_candles(report):
    prices = {0: 5, 4: 3, 5: 8, 6: None}
    bars = [bar("A", timestamp_at(MONDAY, n), price) for n, price in prices.items()]
    assert report("intraday_candles", minute_bars=bars) == [
        ("A", 5, timestamp_at(MONDAY), 5, 5, 3, 3, 2, 2),
        ("A", 5, timestamp_at(MONDAY, 5), 8, 8, 8, 8, 1, 1),
        ("A", 15, timestamp_at(MONDAY), 5, 8, 3, 8, 3, 3),
        ("A", 60, timestamp_at(MONDAY), 5, 8, 3, 8, 3, 3),
    ]


def test_period_candles(report):
    bars = [bar("A", day(n), price) for n, price in {-4: 2, -1: 4, 0: 0, 14: 5}.items()]
    assert report("period_candles", daily_bars=bars) == [
        ("A", "month", day(-32), 2, 2, 2, 2, 1, 1, None),
        ("A", "month", day(-3), 4, 5, 4, 5, 2, 2, 1.5),
        ("A", "week", day(-7), 2, 4, 2, 4, 2, 2, None),
        ("A", "week", day(14), 5, 5, 5, 5, 1, 1, 0.25),
    ]


def test_daily_returns_volatility(report):
    rows = report(
        "daily_returns_volatility", daily_bars=closes("A", *[1, 2] * 10, None, 1)
    )
    assert rows[:2] == [("A", day(0), 1, None, 0, None), ("A", day(1), 2, 1, 1, None)]
    volatility = pytest.approx(0.75 * (252 * 20 / 19) ** 0.5)
    assert rows[19:] == [
        ("A", day(19), 2, 1, 1, None),
        ("A", day(21), 1, -0.5, 0, volatility),
    ]


def test_moving_average_crosses(report):
    assert report(
        "moving_average_crosses", daily_bars=closes("A", *[200] * 50, 300, 100, 100)
    ) == [
        ("A", day(50), "up", 300, 205, 202),
        ("A", day(51), "down", 100, 200, 200),
    ]


def test_macd_signal(report):
    first, second = report("macd_signal", daily_bars=closes("A", 100, 0, 451))
    assert first == ("A", day(0), 100, 100, 0, 0)
    assert second[2:] == pytest.approx((154, 126, 28, 5.6))


def test_market_breadth(report):
    bars = (
        closes("A", *[5] * 19, 6, 7)
        + closes("B", *[5] * 19, 4, 4)
        + closes("C", 2, None, 1)
    )
    rows = report("market_breadth", daily_bars=bars)
    assert rows[:2] == [(day(1), 0, 0, 2, 0, 0, 0), (day(2), 0, 1, 2, 0, 0, -1)]
    assert rows[18:] == [(day(19), 1, 1, 0, 0, 0, -1), (day(20), 1, 0, 1, 1, 0, 0)]


def test_daily_top_movers(report):
    bars = (
        closes("B", 3, 5)
        + closes("A", 6, 10)
        + closes("C", 8)
        + [bar("C", day(1), 6, None)]
    )
    assert [row[1:] for row in report("daily_top_movers", daily_bars=bars)] == [
        ("most_actively_traded", 1, "A", 10, 4, Decimal("66.6667"), 1),
        ("most_actively_traded", 2, "B", 5, 2, Decimal("66.6667"), 1),
        ("top_gainers", 1, "A", 10, 4, Decimal("66.6667"), 1),
        ("top_gainers", 2, "B", 5, 2, Decimal("66.6667"), 1),
        ("top_losers", 1, "C", 6, -2, -25, None),
    ]


def test_intraday_volume_profile(report):
    volumes = [
        ("A", timestamp_at(MONDAY), 1),
        ("A", timestamp_at(TUESDAY, 29), 2),
        ("A", timestamp_at(MONDAY, 30), 1),
    ]
    volumes += [("B", timestamp_at(MONDAY), 4), ("B", timestamp_at(MONDAY, 30), 0)]
    bars = [bar(ticker, time, 1, volume) for ticker, time, volume in volumes]
    assert report("intraday_volume_profile", minute_bars=bars) == [
        ("A", "10:00", 3, 2, 0.75, 0.875),
        ("A", "10:30", 1, 1, 0.25, 0.125),
        ("B", "10:00", 4, 1, 1, 0.875),
    ]


def test_minute_gaps(report):
    bars = [bar("A", timestamp_at(MONDAY, n), None) for n in (-31, -20, -10, 360)]
    assert report(
        "minute_gaps", minute_bars=[*bars, bar("A", timestamp_at(TUESDAY, 360), 1)]
    ) == [
        ("A", timestamp_at(MONDAY, -30), timestamp_at(MONDAY, -20), 10),
        ("A", timestamp_at(MONDAY, -9), timestamp_at(MONDAY, 360), 369),
    ]


def test_daily_missing_sessions(report):
    bars = [bar("MARKET", day(n), 1) for n in (0, 1, 2, 3, 7, 8, 9)]
    bars += [bar("A", day(n), price) for n, price in {1: 4, 2: None, 8: 5}.items()]
    assert report("daily_missing_sessions", daily_bars=bars) == [
        ("A", day(3), day(2), 1, 4),
        ("A", day(7), day(2), 2, 4),
    ]


def test_bar_revisions(report):
    bar_versions = [
        bar("A", timestamp_at(MONDAY), 2, volume, loaded=n)
        for n, volume in enumerate([5, 5, None, 5])
    ]
    assert [
        row[2:] for row in report("bar_revisions", minute_bars=bar_versions * 2)
    ] == [
        (
            timestamp_at(WEDNESDAY, 2),
            timestamp_at(WEDNESDAY, 1),
            "volume",
            2,
            2,
            5,
            None,
        ),
        (
            timestamp_at(WEDNESDAY, 3),
            timestamp_at(WEDNESDAY, 2),
            "volume",
            2,
            2,
            None,
            5,
        ),
    ]


def test_bar_quality_report(report):
    bars = closes("A", 0, None, -1) + [bar("A", day(0), 3, -1, high=2, loaded=1)]
    assert report("bar_quality_report", daily_bars=bars) == [
        ("daily_bars", "A", 4, 3, 1, 1, 1, 1)
    ]


def test_daily_minute_reconcile(report):
    minute_bars = [
        bar(ticker, timestamp_at(MONDAY, n), 5)
        for ticker in "ABC"
        for n in (-30, 359, 360)
    ]
    daily_bars = [bar("A", MONDAY, 5, 2), bar("B", MONDAY, 6, 2), *closes("D", 1, 1)]
    assert report(
        "daily_minute_reconcile", minute_bars=minute_bars, daily_bars=daily_bars
    ) == [
        ("A", MONDAY, 2, 0, 0, 0, 0, "match"),
        ("B", MONDAY, 2, 1, 1, 1, 0, "differs"),
        ("C", MONDAY, 2, None, None, None, None, "no_daily"),
        ("D", MONDAY, 0, None, None, None, None, "no_minutes"),
    ]


def test_load_latency_report(report):
    load_delays = [("A", 6), ("A", 99), ("B", 8)]
    bars = [
        bar(ticker, timestamp_at(WEDNESDAY), 1, loaded=minute)
        for ticker, minute in load_delays
    ]
    actual = report("load_latency_report", minute_bars=bars)
    assert actual == [("minute_bars", WEDNESDAY, 2, 1, 6, 7)]


def test_topic_offset_audit(report):
    offset_minute_pairs = [(3, 0), (4, 2), (4, 2), (7, 1), (9, 2)]
    messages = [
        (offset, "t", 0, None, None, timestamp_at(MONDAY, n), 0)
        for offset, n in offset_minute_pairs
    ]
    actual = report("topic_offset_audit", topic_messages=messages)
    assert actual == [("t", 0, 4, 1, 3, 9, 3, 2, 1, 60_000)]


def test_message_routing(report):
    # Synthetic payloads, including a malformed message crafted to look like valid JSON.
    payloads = [b"A", b'{"ticker": "A"}', b" A", b'{"ticker":"A"}],"x":[1', b"\xff"]
    messages = [
        (n, "t", 0, None, payload, timestamp_at(MONDAY), 0)
        for n, payload in enumerate(payloads)
    ]
    watch_lists = [(1, MONDAY, "A\n A\r\n"), (2, MONDAY, "A"), (3, TUESDAY, "A")]
    actual = report(
        "message_routing", topic_messages=messages * 2, watch_lists=watch_lists
    )
    tracked = ("A", 2, "tracked")
    unreadable = (None, 0, "unreadable")
    assert [row[3:] for row in actual] == [
        *[tracked] * 2,
        (" A", 0, "untracked"),
        *[unreadable] * 2,
    ]


def test_intraday_round_report(report):
    fetch_results = [("A", 200, "h\r1\r\n\n2"), ("B", 201, "h\n1"), ("C", None, None)]
    responses = [
        (n, 7, 1, MONDAY, t, timestamp_at(MONDAY, n), *rest)
        for n, (t, *rest) in enumerate(fetch_results)
    ]
    actual = report("intraday_round_report", intraday_responses=responses)
    assert actual == [
        (7, timestamp_at(MONDAY), timestamp_at(MONDAY, 2), 3, 2, False, "B", 2)
    ]


def test_refetch_queue(report):
    fetch_results = [
        ("A", 503, ""),
        ("A", 200, "bars"),
        ("B", 200, "bars"),
        ("B", None, None),
    ]
    fetch_results += [("C", 200, ""), ("D", 200, '{"Information": "Slow down."}')]
    responses = [
        (n, MONDAY, t, timestamp_at(MONDAY), *rest)
        for n, (t, *rest) in enumerate(fetch_results)
    ]
    assert [row[3:] for row in report("refetch_queue", daily_responses=responses)] == [
        ("B", 2, timestamp_at(MONDAY), None, "no_answer"),
        ("C", 1, timestamp_at(MONDAY), 200, "empty"),
        ("D", 1, timestamp_at(MONDAY), 200, "notice"),
    ]


def test_sentiment_daily_trend(report):
    labels = [(0, "Bullish"), (0, "Bullish"), (6, "Somewhat-Bearish"), (7, "neutral")]
    mentions = [
        (t, day(n), label, timestamp_at(MONDAY))
        for t in ("A", None)
        for n, label in labels
    ]
    assert report("sentiment_daily_trend", news_sentiment=mentions) == [
        ("A", day(0), 2, 0, 0, 2, 0, 2, 2),
        ("A", day(6), 1, 1, 0, 0, 0, -1, 1),
        ("A", day(7), 1, 0, 0, 0, 1, None, -1),
    ]


def test_sentiment_next_day_return(report):
    bars = [bar("A", day(n), price) for n, price in {0: 4, 1: 8, 7: 4}.items()]
    mentions = [
        ("A", day(n), "Bullish", timestamp_at(MONDAY)) for n in (-1, 0, 0, 1, 2, 7)
    ]
    actual = report(
        "sentiment_next_day_return", daily_bars=bars, news_sentiment=mentions
    )
    assert actual == [(day(-3), "Bullish", 2, 0.25, 0.25, 0.5)]


def test_movers_streaks(report):
    fetch_results = [
        (200, "XAB"),
        (503, ""),
        (200, "XAA"),
        (200, "AB"),
        (200, ""),
        (200, "A"),
    ]
    responses = [
        (n, 1, day(n), timestamp_at(day(n)), status, movers_payload(*gainers))
        for n, (status, gainers) in enumerate(fetch_results)
    ]
    assert report("movers_streaks", movers_responses=responses) == [
        (1, "top_gainers", "A", day(0), day(3), 3, 1),
        (1, "top_gainers", "X", day(0), day(2), 2, 1),
    ]


def test_co_mention_pairs(report):
    articles = [
        article(str(n), *tickers)
        for n, tickers in enumerate(["ABC", "BAA", "A", "C", ""])
    ]
    responses = [
        (n, "A", timestamp_at(MONDAY), 200, news_payload(*articles)) for n in (1, 2)
    ]
    actual = report("co_mention_pairs", news_responses=responses)
    assert actual == [pytest.approx(("A", "B", 2, 3, 2, 2 / 3, 4 / 3))]


def test_news_replay_asof(report):
    messages = [(n, "t", 0, None, b"A", timestamp_at(MONDAY, n), 0) for n in range(4)]
    fetch_results = [
        (1, 200, news_payload(article("u", "A"))),
        (2, 503, ""),
        (3, 200, "cut off"),
    ]
    responses = [(n, "A", timestamp_at(MONDAY, n), *rest) for n, *rest in fetch_results]
    actual = report(
        "news_replay_asof", topic_messages=messages, news_responses=responses
    )
    first_match = (1, timestamp_at(MONDAY, 1), 1, "Bullish")
    assert [row[4:] for row in actual] == [
        (None,) * 4,
        first_match,
        first_match,
        (3, timestamp_at(MONDAY, 3), 0, None),
    ]


def test_sentiment_strategy_backtest(report):
    bars = closes("A", 4, 8, 4, 4) + closes("B", 8, 4, None, 4)
    news = [
        ("A", day(-5), "Bullish", timestamp_at(MONDAY)),
        ("B", day(0), "Bearish", timestamp_at(MONDAY, 360)),
    ]
    assert report(
        "sentiment_strategy_backtest", daily_bars=bars, news_sentiment=news
    ) == [
        (day(0), 1, 0, 0.5, 0.5, 1.5),
        (day(1), 1, 1, -0.25, 0.5, 1.125),
        (day(2), 0, 0, 0, 1, 1.125),
    ]


def test_watch_list_value_at_risk(report):
    bars = (
        closes("MARKET", *[1] * 23)
        + closes("A", 8, 2, 1)
        + closes("NEW", *[None] * 21, 9, 1)
    )
    watch_lists = [(1, day(22), "A\n A\nMARKET\nNEW\nUNKNOWN"), (2, day(22), "NEW")]
    assert report(
        "watch_list_value_at_risk", daily_bars=bars, watch_lists=watch_lists
    ) == [
        (1, day(22), 95, 2, 21, 0.25, 0.3125),
        (1, day(22), 99, 2, 21, 0.375, 0.375),
    ]


def test_watch_list_correlations(report):
    bars = (
        closes("A", *[1, 2] * 15, 1)
        + closes("B", *[2, 1] * 15, 2)
        + closes("FLAT", *[3] * 31)
    )
    bars += closes("SHORT", *[1, 2] * 15)
    watch_lists = [
        (1, MONDAY, "B\nA\nSHORT"),
        (2, MONDAY, "A\nB"),
        (3, MONDAY, "FLAT\nA"),
    ]
    actual = report("watch_list_correlations", daily_bars=bars, watch_lists=watch_lists)
    assert actual == [("A", "B", 30, pytest.approx(-1)), ("A", "FLAT", 30, None)]


def test_fetch_health_hourly(report):
    fetch_results = list(enumerate([(200, "é"), (304, '"Information"'), (None, None)]))
    daily = [
        (n, MONDAY, "A", timestamp_at(MONDAY, 59), *result)
        for n, result in fetch_results
    ]
    news = [(n, "A", timestamp_at(MONDAY, 60), *result) for n, result in fetch_results]
    assert report(
        "fetch_health_hourly", daily_responses=daily, news_responses=news
    ) == [
        ("daily_responses", timestamp_at(MONDAY), 3, 2, 1, 0, 1, 15),
        ("news_responses", timestamp_at(MONDAY, 60), 3, 1, 1, 1, 0, 15),
    ]


def test_tracked_ticker_freshness(report):
    actual = report(
        "tracked_ticker_freshness",
        watch_lists=[(1, TUESDAY, "A\nA"), (2, TUESDAY, "A")],
        daily_responses=[
            (n, MONDAY, "A", timestamp_at(day(n)), 304, "") for n in (1, 2)
        ],
        news_responses=[
            (1, "A", timestamp_at(MONDAY), 200, ""),
            (2, "A", timestamp_at(TUESDAY), 304, ""),
        ],
    )
    assert actual == [
        (TUESDAY, "A", 2, timestamp_at(TUESDAY), None, timestamp_at(MONDAY), 2)
    ]


def make_news_responses(*articles):
    return [(1, "A", timestamp_at(MONDAY), 200, news_payload(*articles))]


def test_movers_news_sentiment(report):
    movers = [
        (n, 1, day(n), timestamp_at(day(n)), 200, movers_payload("A", "A"))
        for n in (0, 3, 4)
    ]
    news = make_news_responses(
        article("u", "A"), article("u", "A", label="Bearish"), article(None, "A")
    )
    assert report(
        "movers_news_sentiment", movers_responses=movers, news_responses=news
    ) == [
        (day(0), "top_gainers", "A", 1, 0, 0, 0),
        (day(3), "top_gainers", "A", 1, 1, 1, 1),
        (day(4), "top_gainers", "A", 1, 0, 0, 0),
    ]


def test_news_flatten_backfill(report):
    news = make_news_responses(
        article("u", "A", time_published="20240230T090000"), article("v", None, "B")
    )
    actual = report("news_flatten_backfill", news_responses=news)
    assert actual == [(1, 2, 2, "B", "2024-03-04", "Bullish")]


def test_co_mention_groups(report):
    ticker_pairs = ["AB"] * 3 + ["BC"] * 3 + ["CD"] * 2
    news = make_news_responses(
        *(article(str(n), *tickers) for n, tickers in enumerate(ticker_pairs))
    )
    actual = report("co_mention_groups", news_responses=news)
    assert actual == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)]


def test_co_mention_rank(report):
    # The hub's score starts at 1/3 and iterates h = 0.9 - 0.85 * h, converging to 18/37.
    hub_score = 18 / 37 + (1 / 3 - 18 / 37) * 0.85**20
    news = make_news_responses(
        article("u", "A", "HUB"), article("v", "B", "HUB"), article("w", "ALONE")
    )
    expected_leaves = [
        (ticker, 1, pytest.approx((1 - hub_score) / 2)) for ticker in "AB"
    ]
    actual = report("co_mention_rank", news_responses=news)
    assert actual == [*expected_leaves, ("HUB", 2, pytest.approx(hub_score))]


def deliveries():
    def make_article(url, label, *tickers):
        return article(
            url, *tickers, title="t", source="Wire", overall_sentiment_label=label
        )

    original = make_article("u", "Neutral", "A")
    edited = make_article("u", "Bullish", "A")
    feeds = [[original], [original], [edited, make_article("v", None, "A", "B", "C")]]
    return [
        (n, "A", timestamp_at(MONDAY, n), 200, news_payload(*feed))
        for n, feed in enumerate(feeds)
    ]


def test_article_edits(report):
    assert report("article_edits", news_responses=deliveries()) == [
        ("u", "t", "Bullish", timestamp_at(MONDAY, 2), timestamp_at(MONDAY, 2), 1),
        ("u", "t", "Neutral", timestamp_at(MONDAY), timestamp_at(MONDAY, 1), 2),
    ]


def test_news_source_scorecard(report):
    actual = report("news_source_scorecard", news_responses=deliveries())
    assert actual == [("Wire", 2, 1, 2, 2, 61, 0.5)]
