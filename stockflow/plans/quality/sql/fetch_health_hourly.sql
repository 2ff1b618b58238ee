WITH attempts AS (
    SELECT 'ranking_pages' AS source, fetched_at, http_status, body, http_status < 400 AS ok FROM ranking_pages
    UNION ALL SELECT 'daily_responses', fetched_at, http_status, body, http_status < 400 FROM daily_responses
    UNION ALL SELECT 'movers_responses', fetched_at, http_status, body, http_status < 400 FROM movers_responses
    UNION ALL SELECT 'intraday_responses', fetched_at, http_status, body, http_status = 200 FROM intraday_responses
    UNION ALL SELECT 'news_responses', fetched_at, http_status, body, http_status = 200 FROM news_responses
)
SELECT source, date_trunc('hour', fetched_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (ok) AS succeeded,
       count(*) FILTER (http_status IS NULL) AS no_answer,
       count(*) FILTER (NOT ok) AS bad_status,
       count(*) FILTER (ok AND regexp_matches(body, '"Information"|"Error Message"')) AS notices,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM attempts GROUP BY ALL
