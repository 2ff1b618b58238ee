SELECT DISTINCT url, ticker, published_at, sentiment
FROM ${news_items}
WHERE url IS NOT NULL AND ticker IS NOT NULL AND published_at IS NOT NULL AND sentiment IS NOT NULL
