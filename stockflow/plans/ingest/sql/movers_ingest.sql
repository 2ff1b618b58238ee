SELECT board_id, run_date, category, position, nullif(ticker, '') AS ticker, nullif(price, '') AS price,
       nullif(change_amount, '') AS change_amount,
       nullif(left(change_percentage, -1), '') AS change_percentage, nullif(volume, '') AS volume
FROM ${movers_items}
WHERE fetch_id IN (SELECT fetch_id FROM ${complete_movers_runs})
