SELECT * FROM news_sentiment
UNION ALL
SELECT ticker, published_at::DATE, sentiment, fetched_at FROM ${news_items_until_defect}
