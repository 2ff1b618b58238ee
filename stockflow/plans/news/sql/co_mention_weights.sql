-- The number of articles that two different tickers of `mentions` share, in both directions.
SELECT a.ticker AS a, b.ticker AS b, count(*) AS weight
FROM mentions a JOIN mentions b ON a.url = b.url AND a.ticker <> b.ticker
GROUP BY 1, 2
