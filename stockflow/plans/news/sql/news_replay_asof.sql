WITH responses AS (
    SELECT ticker, fetch_id, fetched_at, coalesce(len(feed), 0)::INT AS articles
    FROM ${news_feeds} WHERE http_status = 200
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY ticker, fetched_at)
),
labels AS (
    SELECT fetch_id, ticker, first(sentiment ORDER BY article_pos, item_pos) AS sentiment
    FROM ${news_items} WHERE sentiment IS NOT NULL GROUP BY 1, 2
)
SELECT topic, msg_partition, msg_offset, m.ticker, r.fetch_id, fetched_at, articles, sentiment
FROM ${readable_records} m
ASOF LEFT JOIN responses r ON r.ticker = m.ticker AND m.msg_time >= r.fetched_at
LEFT JOIN labels l ON l.fetch_id = r.fetch_id AND l.ticker = m.ticker
