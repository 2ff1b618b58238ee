SELECT ticker, bar_time, volume, median(volume) OVER before AS baseline, volume / baseline AS ratio
FROM ${current_minute_bars}
WHERE volume > 0
WINDOW before AS (PARTITION BY ticker ORDER BY bar_time ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER before = 30 AND volume >= 5 * baseline
