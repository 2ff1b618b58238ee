WITH tracked AS (
    SELECT run_date, ticker, count(DISTINCT board_id) AS boards FROM ${list_entries} GROUP BY ALL
),
fetched AS (
    SELECT *,
           (SELECT max(fetched_at) FROM daily_responses r
            WHERE r.ticker = t.ticker AND http_status < 400 AND fetched_at::DATE <= t.run_date) AS last_daily,
           (SELECT max(fetched_at) FROM intraday_responses r
            WHERE r.ticker = t.ticker AND http_status = 200 AND fetched_at::DATE <= t.run_date) AS last_intraday,
           (SELECT max(fetched_at) FROM news_responses r
            WHERE r.ticker = t.ticker AND http_status = 200 AND fetched_at::DATE <= t.run_date) AS last_news
    FROM tracked t
)
SELECT *, (3 - len(list_filter([last_daily, last_intraday, last_news], lambda t: t >= run_date)))::INT AS stale_feeds
FROM fetched
