SELECT ticker, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS messages
FROM (
    SELECT ticker, time_bucket(INTERVAL 5 MINUTE, msg_time) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM ${readable_records}
)
GROUP BY ticker, window_start
