-- One row per movers response and ranking array that it has.
SELECT fetch_id, fetched_at, board_id, run_date, is_latest, category,
       json_extract(payload -> category, '$[*]') AS items
FROM (
    SELECT *, unnest(['top_gainers', 'top_losers', 'most_actively_traded']) AS category
    FROM ${movers_payloads}
)
WHERE json_type(payload -> category) = 'ARRAY'
