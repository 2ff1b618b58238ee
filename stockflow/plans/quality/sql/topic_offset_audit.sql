WITH records AS (
    SELECT *, msg_offset - lag(msg_offset) OVER log AS step,
           epoch_us(max(msg_time) OVER log) - epoch_us(msg_time) AS lateness
    FROM (SELECT topic, msg_partition, msg_offset, msg_time, count(*) AS copies FROM topic_messages GROUP BY ALL)
    WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, count(*) AS records, (sum(copies) - count(*))::BIGINT AS redelivered,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (step > 1) AS gaps, count(*) FILTER (lateness > 0) AS late_records,
       max(lateness) // 1000 AS max_lateness_ms
FROM records GROUP BY topic, msg_partition
