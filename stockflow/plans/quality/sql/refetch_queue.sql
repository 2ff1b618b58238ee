WITH attempts AS (
    SELECT 'ranking_pages' AS source, * FROM ranking_pages
    UNION ALL BY NAME SELECT 'movers_responses' AS source, * FROM movers_responses
    UNION ALL BY NAME SELECT 'daily_responses' AS source, * FROM daily_responses
)
SELECT source, run_date, board_id, ticker, count(*) OVER request AS attempts,
       fetched_at AS last_fetched_at, http_status,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'bad_status'
            WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN contains(body, '"Information"') OR contains(body, '"Error Message"') THEN 'notice'
       END AS reason
FROM attempts
WINDOW request AS (PARTITION BY source, run_date, board_id, ticker)
QUALIFY row_number() OVER (request ORDER BY fetched_at DESC, fetch_id DESC) = 1 AND reason IS NOT NULL
