SELECT date_trunc('month', news_date)::DATE AS month, sentiment, count(*) AS events,
       avg(daily_return) AS mean_return, median(daily_return) AS median_return,
       avg((daily_return > 0)::INT) AS up_share
FROM (SELECT DISTINCT ticker, news_date, sentiment FROM ${scored_mentions} WHERE points IS NOT NULL) e
ASOF JOIN ${daily_closes} c ON c.ticker = e.ticker AND e.news_date < c.bar_date
WHERE bar_date - news_date <= 5 AND daily_return IS NOT NULL
GROUP BY 1, 2
