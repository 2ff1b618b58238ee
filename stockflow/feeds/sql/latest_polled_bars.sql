-- The winning version of each polled minute.
SELECT ticker, bar_time, open_price, high_price, low_price, close_price, volume, fetched_at
FROM ${polled_bars}
QUALIFY row_number() OVER (
    PARTITION BY ticker, bar_time ORDER BY fetched_at DESC, fetch_id DESC, line_no) = 1
