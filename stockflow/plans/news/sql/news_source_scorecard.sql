WITH articles AS (
    SELECT *, (epoch_us(first_seen) - epoch_us(published_at)) // 1000 / 60000 AS minutes,
           list_position(['Bearish', 'Somewhat-Bearish', 'Neutral', 'Somewhat-Bullish', 'Bullish'],
                         sentiment) - 3 AS points
    FROM ${news_article_table}
)
SELECT source, count(*) AS articles, count(points) AS labelled, avg(points) AS mean_score,
       avg(len(tickers)) AS mean_tickers, avg(minutes) AS mean_delay_minutes,
       avg((minutes <= 60)::INT) AS prompt_share
FROM articles WHERE source IS NOT NULL GROUP BY source
