-- Each intraday response once per listing, outside the polling rounds in which a listed one failed.
SELECT * FROM intraday_responses JOIN ${list_entries} USING (board_id, run_date, ticker)
QUALIFY bool_and(http_status IS NOT DISTINCT FROM 200) OVER (PARTITION BY round_id)
