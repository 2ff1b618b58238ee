-- Every sentiment item of every copy of an article.
SELECT * EXCLUDE (item), item ->> 'ticker' AS ticker, item ->> 'ticker_sentiment_label' AS sentiment
FROM (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_pos
    FROM ${news_articles}
)
