SELECT *
FROM ${current_minute_bars}
JOIN (
    SELECT ticker, bar_time, min(loaded_at) AS first_loaded_at, count(*) AS copies
    FROM minute_bars GROUP BY ALL
) USING (ticker, bar_time)
