WITH marked AS (
    SELECT *, msg_time > lag(msg_time) OVER (PARTITION BY ticker ORDER BY msg_time) + INTERVAL 5 MINUTE AS opens
    FROM ${readable_records}
)
SELECT ticker, min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS messages
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ticker ORDER BY msg_time) AS burst FROM marked)
GROUP BY ticker, burst
