SELECT ticker, width_minutes, time_bucket(to_minutes(width_minutes), bar_time) AS window_start,
       first(open_price ORDER BY bar_time) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, last(close_price ORDER BY bar_time) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS bars
FROM (
    SELECT *, unnest([5, 15, 60]) AS width_minutes FROM ${current_minute_bars}
    WHERE list_count([open_price, high_price, low_price, close_price, volume]) = 5
)
GROUP BY 1, 2, 3
