WITH candles AS (
    SELECT ticker, period, date_trunc(period, bar_date)::DATE AS period_start,
           first(open_price ORDER BY bar_date) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, last(close_price ORDER BY bar_date) AS close_price,
           sum(volume)::BIGINT AS volume, count(*) AS bars
    FROM (
        SELECT *, unnest(['week', 'month']) AS period FROM ${current_daily_bars}
        WHERE open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0 AND volume IS NOT NULL
    )
    GROUP BY 1, 2, 3
)
SELECT *, close_price::DOUBLE / lag(close_price) OVER (PARTITION BY ticker, period ORDER BY period_start) - 1
          AS period_return
FROM candles
