WITH RECURSIVE closes AS MATERIALIZED (
    SELECT ticker, bar_date, number, close_price::DOUBLE AS price FROM ${daily_closes}
),
steps AS (
    SELECT ticker, bar_date, number, price AS ema_12, price AS ema_26, 0::DOUBLE AS signal
    FROM closes WHERE number = 1
    UNION ALL
    SELECT c.ticker, c.bar_date, c.number,
           ema_12 + 2 / 13 * (price - ema_12) AS fast,
           ema_26 + 2 / 27 * (price - ema_26) AS slow,
           signal + 2 / 10 * (fast - slow - signal)
    FROM steps s JOIN closes c ON c.ticker = s.ticker AND c.number = s.number + 1
)
SELECT ticker, bar_date, ema_12, ema_26, ema_12 - ema_26 AS macd, signal FROM steps
