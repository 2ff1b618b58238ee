SELECT board_id, run_date, generate_subscripts(tickers, 1)::INT AS position, unnest(tickers) AS ticker
FROM ${scraped_lists}
