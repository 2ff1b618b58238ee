WITH bars AS ${current_daily_bars},
grid AS (
    SELECT ticker, bar_date
    FROM (SELECT ticker, min(bar_date) AS since, max(bar_date) AS until FROM bars GROUP BY ALL)
    JOIN (SELECT DISTINCT bar_date FROM bars) ON bar_date BETWEEN since AND until
),
missing AS (
    SELECT ticker, bar_date, max(bars.bar_date) OVER days AS previous_date,
           last_value(CASE WHEN close_price > 0 THEN close_price END IGNORE NULLS) OVER days AS carried_close
    FROM grid LEFT JOIN bars USING (ticker, bar_date)
    WINDOW days AS (PARTITION BY ticker ORDER BY bar_date)
    QUALIFY loaded_at IS NULL
)
SELECT ticker, bar_date, previous_date,
       (row_number() OVER (PARTITION BY ticker, previous_date ORDER BY bar_date))::INT AS sessions_missed,
       carried_close
FROM missing
