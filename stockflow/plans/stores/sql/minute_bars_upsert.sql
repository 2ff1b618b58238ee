SELECT * EXCLUDE (is_stored)
FROM (
    SELECT *, true AS is_stored FROM ${current_minute_bars}
    UNION ALL
    SELECT *, false FROM ${latest_polled_bars}
)
QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY loaded_at DESC, is_stored DESC) = 1
