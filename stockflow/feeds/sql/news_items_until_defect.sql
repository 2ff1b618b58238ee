-- The items that come before the first defect of their feed.
WITH items AS ${news_items},
defects AS (
    SELECT fetch_id, [article_pos, item_pos] AS place FROM items WHERE sentiment IS NULL
    UNION ALL
    SELECT fetch_id, [article_pos, 0] FROM ${news_articles} a
    WHERE published_at IS NULL OR a.items IS NULL
)
SELECT items.*
FROM items LEFT JOIN (SELECT fetch_id, min(place) AS stop FROM defects GROUP BY ALL) USING (fetch_id)
WHERE stop IS NULL OR [article_pos, item_pos] < stop
