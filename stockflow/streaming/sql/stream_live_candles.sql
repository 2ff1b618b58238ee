SELECT ticker, time_bucket(INTERVAL 5 MINUTE, bar_time) AS window_start,
       first(open_price ORDER BY bar_time) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, last(close_price ORDER BY bar_time) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS bars
FROM ${latest_polled_bars} GROUP BY 1, 2
