-- Current daily bars with a usable close, numbered and compared with the bar before.
SELECT *,
       row_number() OVER days AS number,
       lag(close_price) OVER days AS previous_close,
       (close_price * 10000)::BIGINT / (lag(close_price) OVER days * 10000)::BIGINT - 1 AS daily_return
FROM ${current_daily_bars}
WHERE close_price > 0
WINDOW days AS (PARTITION BY ticker ORDER BY bar_date)
