SELECT ticker, bar_time, (sum(volume) OVER so_far)::BIGINT AS day_volume,
       max(high_price) OVER so_far AS day_high, min(low_price) OVER so_far AS day_low,
       sum(volume * (high_price + low_price + close_price)::DOUBLE / 3) OVER so_far / day_volume AS vwap
FROM ${current_minute_bars}
WHERE high_price > 0 AND low_price > 0 AND close_price > 0 AND volume > 0
WINDOW so_far AS (PARTITION BY ticker, bar_time::DATE ORDER BY bar_time)
