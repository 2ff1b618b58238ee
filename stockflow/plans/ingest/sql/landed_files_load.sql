WITH responses AS (SELECT * FROM ${latest_daily_responses} WHERE NOT failed AND ticker <> ''),
lines AS ${csv_lines}
SELECT run_date, ticker, "timestamp", "open", high, low, "close", volume
FROM ${text_cells}
WHERE len(cells) = 6
