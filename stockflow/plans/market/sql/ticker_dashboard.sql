WITH closes AS ${daily_closes},
mentions AS ${scored_mentions},
latest AS (SELECT * FROM closes QUALIFY number = max(number) OVER (PARTITION BY ticker))
SELECT ticker, bar_date AS as_of, close_price, daily_return AS day_return,
       (SELECT max(close_price) FROM closes c WHERE c.ticker = l.ticker AND c.bar_date > l.bar_date - 365) AS year_high,
       (SELECT min(close_price) FROM closes c WHERE c.ticker = l.ticker AND c.bar_date > l.bar_date - 365) AS year_low,
       (SELECT avg(volume) FROM closes c WHERE c.ticker = l.ticker AND c.number > l.number - 20) AS average_volume,
       (SELECT count(*) FROM mentions m
        WHERE m.ticker = l.ticker AND news_date BETWEEN l.bar_date - 6 AND l.bar_date) AS mentions,
       (SELECT avg(points) FROM mentions m
        WHERE m.ticker = l.ticker AND news_date BETWEEN l.bar_date - 6 AND l.bar_date) AS sentiment_score
FROM latest l
