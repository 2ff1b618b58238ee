WITH movers AS (
    SELECT run_date, category, ticker, count(DISTINCT board_id) AS boards
    FROM ${movers_items} WHERE is_latest AND ticker IS NOT NULL GROUP BY ALL
)
SELECT m.*, count(DISTINCT url) AS articles,
       count(DISTINCT url) FILTER (sentiment IN ('Bullish', 'Somewhat-Bullish')) AS bullish,
       count(DISTINCT url) FILTER (sentiment IN ('Bearish', 'Somewhat-Bearish')) AS bearish
FROM movers m
LEFT JOIN ${news_items} n ON n.ticker = m.ticker AND published_at::DATE BETWEEN run_date - 3 AND run_date - 1
GROUP BY ALL
