-- The runs whose latest payload has all three rankings, and every field in every item.
SELECT board_id, run_date, fetch_id, sum(len(items))::BIGINT AS items
FROM ${movers_rankings}
WHERE is_latest AND fetch_id NOT IN (
    SELECT fetch_id FROM ${movers_items}
    WHERE (ticker || price || change_amount || change_percentage || volume) IS NULL
)
GROUP BY ALL HAVING count(*) = 3
