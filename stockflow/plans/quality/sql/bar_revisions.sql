WITH loads AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, bar_time ORDER BY loaded_at) AS number
    FROM (SELECT DISTINCT * FROM minute_bars)
)
SELECT b.ticker, b.bar_time, b.loaded_at, a.loaded_at AS previous_loaded_at,
       concat_ws(',', CASE WHEN a.open_price IS DISTINCT FROM b.open_price THEN 'open_price' END,
                      CASE WHEN a.high_price IS DISTINCT FROM b.high_price THEN 'high_price' END,
                      CASE WHEN a.low_price IS DISTINCT FROM b.low_price THEN 'low_price' END,
                      CASE WHEN a.close_price IS DISTINCT FROM b.close_price THEN 'close_price' END,
                      CASE WHEN a.volume IS DISTINCT FROM b.volume THEN 'volume' END) AS changed,
       a.close_price AS old_close, b.close_price AS new_close, a.volume AS old_volume, b.volume AS new_volume
FROM loads a JOIN loads b ON a.ticker = b.ticker AND a.bar_time = b.bar_time AND a.number + 1 = b.number
WHERE changed <> ''
