WITH judged AS (
    SELECT *, CASE WHEN len(cells) <> 6 THEN 'cell_count'
                   WHEN bar_time IS NULL THEN 'bad_time'
                   WHEN NOT numbers_ok THEN 'bad_number'
                   WHEN low_price = 0 OR least(open_price, close_price) < low_price
                        OR greatest(open_price, close_price) > high_price THEN 'bad_range'
                   ELSE 'ok' END AS verdict
    FROM ${polled_lines}
)
SELECT fetch_id, line_no, ticker, verdict, bar_time, open_price, high_price, low_price, close_price, volume
FROM judged WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT fetch_id, line_no, ticker, verdict FROM judged WHERE verdict <> 'ok'
