WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY board_id, run_date ORDER BY fetched_at, fetch_id) AS attempt
    FROM ${movers_payloads}
)
SELECT board_id, run_date, fetch_id, body
FROM attempts
WHERE json_type(payload) = 'OBJECT' AND (attempt = 1 OR is_latest AND run_date = DATE '2024-03-06')
QUALIFY attempt = max(attempt) OVER (PARTITION BY board_id, run_date)
