"""Registry of the reports, stored tables and streams available from the CLI."""

from stockflow.feeds.news import read_news
from stockflow.feeds.responses import read_successful
from stockflow.models import bad_ticks, direction, headlines, peers, themes
from stockflow.models.volume import volume_forecast_model
from stockflow.plans.market import (
    boards,
    breadth,
    candles,
    correlations,
    dashboard,
    portfolios,
    splits,
    trends,
    volume,
)
from stockflow.plans.news import co_mentions, publishers, reactions, replay, sketches
from stockflow.plans.news.sentiment import movers_news_sentiment, sentiment_daily_trend
from stockflow.plans.quality import bars, fetches, gaps, messages, quarantine
from stockflow.plans.stores import articles, daily_bars, exports, minute_bars, movers
from stockflow.plans.stores.sentiment import append_sentiment, news_flatten_backfill
from stockflow.sources.tables import read_table
from stockflow.streaming import (
    activity,
    archive,
    fetch_delay,
    intraday,
    news,
    quotes,
    sentiment,
)

# Each report takes (spark, data_dir) and returns a DataFrame.
REPORTS = {
    report.__name__: report
    for report in (
        bars.bar_quality_report,
        bars.bar_revisions,
        bars.daily_minute_reconcile,
        bars.load_latency_report,
        fetches.fetch_health_hourly,
        fetches.intraday_round_report,
        fetches.refetch_queue,
        fetches.tracked_ticker_freshness,
        gaps.daily_missing_sessions,
        gaps.minute_gaps,
        messages.message_routing,
        messages.topic_offset_audit,
        boards.movers_streaks,
        boards.ranking_changes,
        breadth.daily_top_movers,
        breadth.market_beta,
        breadth.market_breadth,
        candles.intraday_candles,
        candles.period_candles,
        correlations.approx_correlated_pairs,
        correlations.watch_list_correlations,
        portfolios.sentiment_strategy_backtest,
        portfolios.watch_list_value_at_risk,
        splits.split_adjusted_closes,
        trends.daily_returns_volatility,
        trends.macd_signal,
        trends.max_drawdown,
        trends.moving_average_crosses,
        volume.approx_volume_quantiles,
        volume.intraday_volume_profile,
        volume.session_vwap,
        volume.volume_spikes,
        co_mentions.co_mention_groups,
        co_mentions.co_mention_pairs,
        co_mentions.co_mention_rank,
        movers_news_sentiment,
        news_flatten_backfill,
        publishers.article_edits,
        publishers.news_source_scorecard,
        reactions.news_price_reaction,
        reactions.sentiment_next_day_return,
        replay.news_replay_asof,
        sentiment_daily_trend,
        sketches.approx_distinct_articles,
        sketches.approx_trending_tickers,
        bad_ticks.bad_tick_detector,
        direction.next_day_direction_model,
        headlines.headline_sentiment_model,
        peers.ticker_behavior_clusters,
        themes.news_theme_discovery,
        volume_forecast_model,
    )
}


def _with_reader(job, reader, *reader_args):
    """Wrap ``job(df, path)`` so that it first reads its input from ``data_dir``."""

    def wrapper(spark, data_dir, path):
        return job(reader(spark, data_dir, *reader_args), path)

    wrapper.__doc__ = job.__doc__
    return wrapper


# Each job takes (spark, data_dir, path) and builds or updates the dataset at that path.
STORES = {
    "articles": _with_reader(articles.build_article_table, read_news),
    "compact_minute_bars": _with_reader(
        minute_bars.compact_minute_bars, read_table, "minute_bars"
    ),
    "daily_bars": daily_bars.upsert_daily_bars,
    "dashboard": dashboard.build_dashboard,
    "list_membership": _with_reader(
        boards.build_membership_history, read_table, "watch_lists"
    ),
    "minute_bars": minute_bars.upsert_minute_bars,
    "minute_loads": _with_reader(exports.write_by_load_date, read_table, "minute_bars"),
    "movers_history": _with_reader(
        movers.build_movers_history, read_successful, "movers_responses"
    ),
    "news_rejects": _with_reader(
        quarantine.quarantine_news, read_table, "news_responses"
    ),
    "sentiment": append_sentiment,
    "validated_bars": _with_reader(
        quarantine.validate_intraday_bars, read_successful, "intraday_responses"
    ),
}

# Each function takes (spark, config) and starts a checkpointed streaming query.
STREAMS = {
    "archive": archive.start_archive,
    "fetch_delays": fetch_delay.start_fetch_delays,
    "intraday": intraday.start_intraday,
    "leaderboard": sentiment.start_leaderboard,
    "live_candles": quotes.start_live_candles,
    "mentions": sentiment.start_new_mentions,
    "message_bursts": activity.start_message_bursts,
    "message_windows": activity.start_message_windows,
    "news": news.start_news,
    "price_alerts": quotes.start_price_alerts,
    "quotes": quotes.start_latest_quotes,
    "sentiment_counts": sentiment.start_sentiment_counts,
}
