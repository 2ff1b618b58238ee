WITH bars AS (
    SELECT *, if(open_price > 0, open_price, NULL) AS opening, ln(if(volume > 0, volume, NULL)) AS size
    FROM ${current_daily_bars} WHERE close_price > 0
),
steps AS (
    SELECT *, lag(close_price) OVER days / coalesce(opening, lead(close_price) OVER days) AS overnight,
           coalesce(lag(opening) OVER days, lag(close_price, 2) OVER days) / close_price AS two_days,
           avg(size) OVER (days ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
               - avg(size) OVER (days ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS volume_step
    FROM bars WINDOW days AS (PARTITION BY ticker ORDER BY bar_date)
),
splits AS (
    SELECT ticker, bar_date, if(overnight >= 1, r, 1 / r) AS step,
           if(volume_step / ln(step) >= 0.5, step, NULL) AS ratio
    FROM steps, unnest([5 / 4, 4 / 3, 3 / 2, 5 / 2, round(greatest(overnight, 1 / overnight))]) t(r)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, bar_date ORDER BY abs(greatest(overnight, 1 / overnight) / r - 1), r
    ) = 1 AND step <> 1 AND abs(overnight / step - 1) <= 0.05 AND abs(two_days / step - 1) <= 0.25
)
SELECT b.ticker, b.bar_date, close_price, max(ratio) FILTER (s.bar_date = b.bar_date) AS split_ratio,
       close_price / coalesce(product(ratio) FILTER (s.bar_date > b.bar_date), 1) AS adjusted_close,
       volume * coalesce(product(ratio) FILTER (s.bar_date > b.bar_date), 1) AS adjusted_volume,
       max(step) FILTER (s.bar_date = b.bar_date) AS price_step
FROM bars b LEFT JOIN splits s USING (ticker)
GROUP BY b.ticker, b.bar_date, close_price, volume
