-- One row per item of a movers ranking, as text.
SELECT * EXCLUDE (item, items), item ->> 'ticker' AS ticker, item ->> 'price' AS price,
       item ->> 'change_amount' AS change_amount, item ->> 'change_percentage' AS change_percentage,
       item ->> 'volume' AS volume
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT AS position
    FROM ${movers_rankings}
)
