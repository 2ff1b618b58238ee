WITH entries AS (SELECT DISTINCT * FROM ${list_entries}),
absences AS (
    SELECT board_id, run_date, ticker
    FROM watch_lists JOIN (SELECT DISTINCT board_id, ticker FROM entries) USING (board_id)
    EXCEPT SELECT * FROM entries
),
ended AS (
    SELECT *, (SELECT min(run_date) FROM absences a
               WHERE a.board_id = e.board_id AND a.ticker = e.ticker AND a.run_date > e.run_date) AS valid_to
    FROM entries e
)
SELECT board_id, ticker, min(run_date) AS valid_from, valid_to, count(*)::INT AS lists
FROM ended GROUP BY board_id, ticker, valid_to
