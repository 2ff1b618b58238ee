WITH records AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_time, value
    FROM ${decoded_messages} WHERE topic = 'ticker_events'
)
SELECT 'earliest' AS start_mode, * FROM records
UNION ALL
SELECT 'explicit', * FROM records
QUALIFY msg_offset >= min(msg_offset) FILTER (msg_time >= DATE '2024-03-06') OVER (PARTITION BY msg_partition)
