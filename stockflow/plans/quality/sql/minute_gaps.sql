WITH covered AS (
    SELECT DISTINCT ticker, date_trunc('minute', bar_time) AS start FROM minute_bars
    WHERE bar_time::TIME >= TIME '09:30' AND bar_time::TIME < TIME '16:00'
),
uncovered AS (
    SELECT ticker, unnest(range(day + TIME '09:30', day + TIME '16:00', INTERVAL 1 MINUTE)) AS start
    FROM (SELECT DISTINCT ticker, start::DATE AS day FROM covered)
    EXCEPT SELECT * FROM covered
)
SELECT ticker, min(start) AS gap_start, max(start) + INTERVAL 1 MINUTE AS gap_end, count(*)::INT AS minutes
FROM (SELECT *, start - to_minutes(row_number() OVER (PARTITION BY ticker ORDER BY start)) AS stretch FROM uncovered)
GROUP BY ticker, stretch HAVING count(*) >= 10
