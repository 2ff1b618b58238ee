WITH bars AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY bar_date) AS peak,
           1 - (close_price * 10000)::BIGINT / (peak * 10000)::BIGINT AS drawdown
    FROM ${daily_closes}
),
troughs AS (
    SELECT * FROM bars QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, bar_date) = 1
)
SELECT t.ticker, t.drawdown AS max_drawdown,
       max(b.bar_date) FILTER (b.bar_date < t.bar_date) AS peak_date,
       max(t.bar_date) FILTER (t.drawdown > 0) AS trough_date,
       min(b.bar_date) FILTER (b.bar_date > t.bar_date) AS recovery_date
FROM troughs t LEFT JOIN bars b ON b.ticker = t.ticker AND t.drawdown > 0 AND b.close_price >= t.peak
GROUP BY 1, 2
