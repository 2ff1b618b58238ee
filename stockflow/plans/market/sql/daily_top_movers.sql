WITH moves AS (
    SELECT bar_date, ticker, volume, close_price AS price, close_price - previous_close AS change_amount,
           (abs(change_amount) * 10000)::HUGEINT AS change_ticks, (previous_close * 10000)::HUGEINT AS ticks,
           ((sign(change_amount) * ((2000000 * change_ticks + ticks) // (2 * ticks)))::DECIMAL(28, 0)
            * 0.0001)::DECIMAL(28, 4) AS change_percent
    FROM ${daily_closes} WHERE number > 1
),
contenders AS (
    SELECT *, 'top_gainers' AS category, change_percent AS merit FROM moves
    UNION ALL SELECT *, 'top_losers', -change_percent FROM moves
    UNION ALL SELECT *, 'most_actively_traded', volume FROM moves
)
SELECT bar_date, category,
       (row_number() OVER (PARTITION BY bar_date, category ORDER BY merit DESC, ticker))::INT AS position,
       ticker, price, change_amount, change_percent, volume
FROM contenders WHERE merit > 0
QUALIFY position <= 20
