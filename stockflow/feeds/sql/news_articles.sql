-- Every delivered copy of an article.
SELECT fetch_id, fetched_at, article_pos, article ->> 'url' AS url, article ->> 'title' AS title,
       article ->> 'source' AS source, article ->> 'overall_sentiment_label' AS overall_label,
       CASE WHEN strftime(try_strptime(stamp, '%Y%m%dT%H%M%S'), '%Y%m%dT%H%M%S') = stamp
            THEN try_strptime(stamp, '%Y%m%dT%H%M%S') END AS published_at,
       CASE WHEN json_type(article, '$.ticker_sentiment') = 'ARRAY'
            THEN json_extract(article, '$.ticker_sentiment[*]') END AS items
FROM (
    SELECT *, article ->> 'time_published' AS stamp
    FROM (
        SELECT fetch_id, fetched_at, unnest(feed) AS article,
               generate_subscripts(feed, 1)::INT AS article_pos
        FROM ${news_feeds}
    )
)
