-- Every news response with its feed, if it has one.
SELECT * EXCLUDE (body),
       CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON), '$.feed') = 'ARRAY'
            THEN json_extract(try_cast(body AS JSON), '$.feed[*]') END AS feed
FROM news_responses
