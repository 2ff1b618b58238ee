WITH entries AS ${list_entries},
returns AS (SELECT ticker, bar_date, daily_return AS r FROM ${daily_closes} WHERE number > 1),
pairs AS (
    SELECT DISTINCT a.ticker AS ticker_a, b.ticker AS ticker_b
    FROM entries a JOIN entries b USING (board_id, run_date) WHERE a.ticker < b.ticker
)
SELECT ticker_a, ticker_b, count(*) AS days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM pairs
JOIN returns a ON a.ticker = ticker_a
JOIN returns b ON b.ticker = ticker_b AND b.bar_date = a.bar_date
GROUP BY 1, 2 HAVING count(*) >= 30
