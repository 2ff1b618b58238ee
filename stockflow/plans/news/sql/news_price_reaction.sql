WITH events AS (
    SELECT DISTINCT url, ticker, published_at FROM ${news_items} WHERE url IS NOT NULL
),
closes AS (
    SELECT ticker, bar_time + INTERVAL 1 MINUTE AS bar_end, close_price
    FROM ${current_minute_bars} WHERE close_price > 0
)
SELECT url, ticker, published_at,
       arg_max(close_price, bar_end) FILTER (bar_end <= published_at) AS price_before,
       arg_max(close_price, bar_end) FILTER (bar_end > published_at) AS price_after,
       price_after::DOUBLE / price_before - 1 AS reaction
FROM events JOIN closes USING (ticker)
WHERE bar_end BETWEEN published_at - INTERVAL 24 HOUR AND published_at + INTERVAL 30 MINUTE
GROUP BY 1, 2, 3 HAVING price_before IS NOT NULL
