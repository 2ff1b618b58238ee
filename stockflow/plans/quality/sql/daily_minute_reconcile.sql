WITH m AS (
    SELECT ticker, bar_time::DATE AS bar_date, count(*) AS bars, max(high_price) AS high_price,
           min(low_price) AS low_price, sum(volume)::BIGINT AS volume,
           last(close_price ORDER BY bar_time) FILTER (close_price IS NOT NULL) AS close_price
    FROM ${current_minute_bars}
    WHERE bar_time::TIME >= TIME '09:30' AND bar_time::TIME < TIME '16:00'
    GROUP BY 1, 2
),
d AS (SELECT * FROM ${current_daily_bars} WHERE bar_date IN (SELECT bar_date FROM m))
SELECT ticker, bar_date, coalesce(bars, 0) AS minute_count,
       d.high_price::DECIMAL(19, 4) - m.high_price AS high_diff,
       d.low_price::DECIMAL(19, 4) - m.low_price AS low_diff,
       d.close_price::DECIMAL(19, 4) - m.close_price AS close_diff,
       d.volume - m.volume AS volume_diff,
       CASE WHEN d.loaded_at IS NULL THEN 'no_daily' WHEN bars IS NULL THEN 'no_minutes'
            WHEN high_diff = 0 AND low_diff = 0 AND close_diff = 0 AND volume_diff = 0 THEN 'match'
            ELSE 'differs' END AS verdict
FROM m FULL JOIN d USING (ticker, bar_date)
