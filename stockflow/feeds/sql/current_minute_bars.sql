-- Each stored minute bar from its latest load.
SELECT * FROM minute_bars
QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY loaded_at DESC) = 1
