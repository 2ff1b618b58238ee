WITH runs AS (
    SELECT fetch_id, category, row_number() OVER (PARTITION BY board_id, category ORDER BY run_date) AS number
    FROM ${movers_rankings} WHERE is_latest
),
listings AS (
    SELECT board_id, category, ticker, run_date, number, min(position) AS position
    FROM ${movers_items} JOIN runs USING (fetch_id, category)
    WHERE ticker IS NOT NULL GROUP BY 1, 2, 3, 4, 5
)
SELECT board_id, category, ticker, min(run_date) AS first_date, max(run_date) AS last_date,
       count(*)::INT AS runs, min(position) AS best_position
FROM (
    SELECT *, number - row_number() OVER (PARTITION BY board_id, category, ticker ORDER BY number) AS streak
    FROM listings
)
GROUP BY board_id, category, ticker, streak HAVING count(*) >= 2
