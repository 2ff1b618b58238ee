-- Every data line of the answered intraday polls, typed as far as possible.
WITH responses AS (SELECT * FROM intraday_responses WHERE http_status = 200),
lines AS ${csv_lines}
SELECT *, CASE WHEN strftime(try_cast(cells[1] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = cells[1]
               THEN try_cast(cells[1] AS TIMESTAMP) END AS bar_time
FROM ${typed_cells}
