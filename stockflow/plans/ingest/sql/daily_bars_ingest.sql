WITH entries AS (
    SELECT board_id, run_date, unnest(string_split_regex(body, '\r\n|\r|\n')) AS ticker FROM watch_lists
),
responses AS (
    SELECT * FROM entries JOIN ${latest_daily_responses} USING (run_date, ticker)
    WHERE ticker <> ''
    QUALIFY NOT bool_or(failed) OVER (PARTITION BY board_id, run_date)
),
lines AS (SELECT * REPLACE (string_split(line, ',') AS cells) FROM ${csv_lines})
SELECT board_id, run_date, ticker, "timestamp", "open", high, low, "close", volume FROM ${text_cells}
