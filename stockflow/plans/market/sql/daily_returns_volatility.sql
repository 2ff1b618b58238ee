SELECT ticker, bar_date, close_price, daily_return,
       close_price::DOUBLE / first(close_price) OVER (PARTITION BY ticker ORDER BY bar_date) - 1 AS cumulative_return,
       CASE WHEN count(daily_return) OVER recent = 20
            THEN stddev_samp(daily_return) OVER recent * sqrt(252) END AS volatility
FROM ${daily_closes}
WINDOW recent AS (PARTITION BY ticker ORDER BY bar_date ROWS 19 PRECEDING)
