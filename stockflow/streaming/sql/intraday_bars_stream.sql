WITH responses AS ${accepted_polls},
lines AS ${csv_lines}
SELECT round_id, run_date, ticker, "timestamp", "open", high, low, "close", volume
FROM ${text_cells}
WHERE len(cells) = 6
