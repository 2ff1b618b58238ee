WITH stored AS (
    SELECT 'minute_bars' AS store, * FROM minute_bars UNION ALL SELECT 'daily_bars', * FROM daily_bars
),
bars AS (
    SELECT *, count(*) OVER (PARTITION BY store, ticker, bar_time) AS copies FROM stored
    QUALIFY row_number() OVER (PARTITION BY store, ticker, bar_time ORDER BY loaded_at DESC) = 1
)
SELECT store, ticker, sum(copies)::BIGINT AS stored_rows, count(*) AS bars,
       count(*) FILTER (list_count([open_price, high_price, low_price, close_price, volume]) < 5) AS incomplete,
       count(*) FILTER (open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0) AS bad_price,
       count(*) FILTER (high_price < open_price OR high_price < low_price OR high_price < close_price
                        OR low_price > open_price OR low_price > close_price) AS bad_range,
       count(*) FILTER (volume < 0) AS bad_volume
FROM bars GROUP BY store, ticker
