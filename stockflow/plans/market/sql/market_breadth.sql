WITH bars AS (
    SELECT *, max(close_price) OVER before AS high, min(close_price) OVER before AS low
    FROM ${daily_closes}
    WINDOW before AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
),
sessions AS (
    SELECT bar_date, count(*) FILTER (close_price > previous_close) AS advancers,
           count(*) FILTER (close_price < previous_close) AS decliners,
           count(*) FILTER (close_price = previous_close) AS unchanged,
           count(*) FILTER (number > 20 AND close_price > high) AS new_highs,
           count(*) FILTER (number > 20 AND close_price < low) AS new_lows
    FROM bars WHERE number > 1 GROUP BY bar_date
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY bar_date))::BIGINT AS advance_decline_line FROM sessions
