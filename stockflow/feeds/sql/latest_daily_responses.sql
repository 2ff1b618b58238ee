-- The last attempt of each daily request.
SELECT *, coalesce(http_status >= 400, true) AS failed FROM daily_responses
QUALIFY row_number() OVER (PARTITION BY run_date, ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1
