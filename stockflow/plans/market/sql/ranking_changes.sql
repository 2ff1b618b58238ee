WITH places AS (SELECT board_id, run_date, ticker, min(position) AS position FROM ${ticker_list_ingest} GROUP BY 1, 2, 3),
steps AS (
    SELECT *, lag(run_date) OVER (PARTITION BY board_id ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT board_id, run_date FROM places)
    QUALIFY previous_date IS NOT NULL
),
compared AS (
    SELECT s.board_id, s.run_date, ticker, previous_date,
           max(position) FILTER (p.run_date = previous_date) AS old_position,
           max(position) FILTER (p.run_date = s.run_date) AS new_position
    FROM steps s JOIN places p ON p.board_id = s.board_id AND p.run_date IN (s.run_date, previous_date)
    GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN old_position IS NULL THEN 'entered' WHEN new_position IS NULL THEN 'left'
               WHEN new_position < old_position THEN 'up' ELSE 'down' END AS change
FROM compared WHERE old_position IS DISTINCT FROM new_position
