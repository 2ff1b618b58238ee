WITH first_loads AS (
    SELECT 'minute_bars' AS store, bar_time::DATE AS bar_date, 5 AS allowed,
           (epoch_us(min(loaded_at)) - epoch_us(bar_time + INTERVAL 1 MINUTE)) / 60e6 AS minutes
    FROM minute_bars GROUP BY ticker, bar_time
    UNION ALL
    SELECT 'daily_bars', bar_date, 4 * 24 * 60,
           (epoch_us(min(loaded_at)) - epoch_us(bar_date + INTERVAL 1 DAY)) / 60e6
    FROM daily_bars GROUP BY ticker, bar_date
)
SELECT store, bar_date, count(*) AS bars, count(*) FILTER (minutes > allowed) AS late_bars,
       avg(minutes) AS mean_delay_minutes, max(minutes) AS max_delay_minutes
FROM first_loads GROUP BY store, bar_date
