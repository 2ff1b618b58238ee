WITH latest AS (
    SELECT ticker, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM news_responses GROUP BY ticker
)
SELECT i.ticker, strftime(published_at, '%Y-%m-%d') AS "timestamp", sentiment
FROM ${decoded_messages} m
SEMI JOIN ${list_entries} e ON e.ticker = m.ticker AND e.run_date = m.msg_time::DATE
JOIN latest ON latest.ticker = m.ticker
JOIN ${news_items_until_defect} i USING (fetch_id)
