SELECT round_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS requests,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       bool_and(http_status IS NOT DISTINCT FROM 200) AS all_ok,
       first(ticker ORDER BY fetched_at, fetch_id) FILTER (http_status IS DISTINCT FROM 200) AS first_failed_ticker,
       coalesce(sum(lines), 0)::BIGINT AS data_lines
FROM intraday_responses
LEFT JOIN (SELECT fetch_id, count(*) AS lines FROM ${polled_lines} GROUP BY ALL) USING (fetch_id)
GROUP BY round_id
