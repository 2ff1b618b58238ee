WITH returns AS (
    SELECT ticker, daily_return AS own, median(daily_return) OVER (PARTITION BY bar_date) AS market
    FROM ${daily_closes} WHERE number > 1
)
SELECT ticker, count(*) AS days,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(own, market) END AS alpha,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM returns GROUP BY ticker HAVING count(*) >= 30
