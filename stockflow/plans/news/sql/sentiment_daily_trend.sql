SELECT ticker, news_date, count(*) AS mentions, count(*) FILTER (points < 0) AS bearish,
       count(*) FILTER (points = 0) AS neutral, count(*) FILTER (points > 0) AS bullish,
       count(*) FILTER (points IS NULL) AS unscored, avg(points) AS score, max(week_mean) AS score_7d
FROM (
    SELECT *, avg(points) OVER (PARTITION BY ticker ORDER BY news_date RANGE INTERVAL 6 DAY PRECEDING) AS week_mean
    FROM ${scored_mentions}
)
GROUP BY ticker, news_date
