WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, ticker ORDER BY fetched_at, fetch_id) AS attempt
    FROM daily_responses
),
first_answers AS (
    SELECT * FROM answers WHERE attempt <= 2 AND http_status IS NOT NULL
    QUALIFY attempt = min(attempt) OVER (PARTITION BY run_date, ticker)
)
SELECT run_date, ticker, coalesce(attempt, 2)::INT AS attempts, http_status,
       CASE WHEN http_status < 400 THEN 'ok' WHEN http_status >= 400 THEN 'bad_status'
            ELSE 'exhausted' END AS outcome,
       body
FROM (SELECT DISTINCT run_date, ticker FROM daily_responses)
LEFT JOIN first_answers USING (run_date, ticker)
