SELECT url, title, source, overall_label AS sentiment, published_at,
       list_sort(list_distinct(list_transform(coalesce(items, []), lambda item: item ->> 'ticker'))) AS tickers,
       min(fetched_at) OVER copies AS first_seen,
       max(fetched_at) OVER copies AS last_seen,
       count(DISTINCT fetch_id) OVER copies AS fetches
FROM ${news_articles}
WHERE url IS NOT NULL
WINDOW copies AS (PARTITION BY url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC, article_pos) = 1
