SELECT url, title, overall_label AS sentiment, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, count(*) AS deliveries
FROM ${news_articles} WHERE url IS NOT NULL
GROUP BY url, title, overall_label
QUALIFY count(*) OVER (PARTITION BY url) > 1
