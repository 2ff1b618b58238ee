WITH sums AS (
    SELECT *, sum(close_price) OVER (PARTITION BY ticker ORDER BY bar_date ROWS 19 PRECEDING) AS short_sum,
           sum(close_price) OVER (PARTITION BY ticker ORDER BY bar_date ROWS 49 PRECEDING) AS long_sum,
           CASE WHEN short_sum * 5 > long_sum * 2 THEN 'up' ELSE 'down' END AS direction
    FROM ${daily_closes}
)
SELECT ticker, bar_date, direction, close_price,
       short_sum::DOUBLE / 20 AS short_average, long_sum::DOUBLE / 50 AS long_average
FROM sums
QUALIFY number > 50 AND direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY bar_date)
