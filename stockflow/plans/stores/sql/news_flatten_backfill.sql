SELECT fetch_id, article_pos, item_pos, ticker, strftime(published_at, '%Y-%m-%d') AS "timestamp", sentiment
FROM ${news_items}
WHERE published_at IS NOT NULL AND ticker IS NOT NULL AND sentiment IS NOT NULL
