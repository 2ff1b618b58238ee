WITH moves AS (
    SELECT b.ticker, bar_time, b.close_price, c.close_price AS reference_close,
           CASE WHEN b.close_price >= 1.03 * c.close_price::DECIMAL(28, 4) THEN 'up'
                WHEN b.close_price <= 0.97 * c.close_price::DECIMAL(28, 4) THEN 'down' END AS direction
    FROM ${polled_bars} b
    ASOF JOIN ${daily_closes} c ON c.ticker = b.ticker AND b.bar_time::DATE > c.bar_date
)
SELECT ticker, bar_time::DATE AS alert_date, direction, min(bar_time) AS first_time, reference_close,
       CASE direction WHEN 'up' THEN max(close_price) ELSE min(close_price) END AS extreme_close
FROM moves WHERE close_price > 0 AND direction IS NOT NULL
GROUP BY ticker, alert_date, direction, reference_close
