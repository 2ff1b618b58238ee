SELECT fetch_id, 0 AS article_pos, 0 AS item_pos,
       CASE WHEN http_status = 200 THEN 'no_feed' ELSE 'bad_status' END AS reason
FROM ${news_feeds} WHERE feed IS NULL
UNION ALL
SELECT fetch_id, article_pos, 0, CASE WHEN published_at IS NULL THEN 'bad_time' ELSE 'no_items' END
FROM ${news_articles} WHERE published_at IS NULL OR items IS NULL
UNION ALL
SELECT fetch_id, article_pos, item_pos, CASE WHEN ticker IS NULL THEN 'no_ticker' ELSE 'no_label' END
FROM ${news_items} WHERE published_at IS NOT NULL AND (ticker IS NULL OR sentiment IS NULL)
