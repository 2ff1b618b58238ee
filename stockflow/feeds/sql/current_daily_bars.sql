-- Each stored daily bar from its latest load.
SELECT * FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY loaded_at DESC) = 1
