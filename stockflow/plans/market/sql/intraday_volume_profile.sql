WITH slots AS (
    SELECT ticker, strftime(time_bucket(INTERVAL 30 MINUTE, bar_time), '%H:%M') AS slot,
           sum(volume)::BIGINT AS volume, count(DISTINCT bar_time::DATE) AS days
    FROM ${current_minute_bars} WHERE volume > 0 GROUP BY 1, 2
)
SELECT *, volume / sum(volume) OVER (PARTITION BY ticker) AS ticker_share,
       sum(volume) OVER (PARTITION BY slot) / sum(volume) OVER () AS market_share
FROM slots
