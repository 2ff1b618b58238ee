-- Every movers response with its JSON, if it succeeded, and whether it is its run's last attempt.
SELECT *, CASE WHEN http_status < 400 THEN try_cast(body AS JSON) END AS payload,
       row_number() OVER (PARTITION BY board_id, run_date ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_latest
FROM movers_responses
