SELECT topic, msg_partition, msg_offset, m.ticker, fetch_id,
       (epoch_us(fetched_at) - epoch_us(msg_time)) // 1000 AS delay_ms
FROM ${readable_records} m
LEFT JOIN (SELECT * EXCLUDE (body) FROM news_responses WHERE http_status = 200) r
    ON r.ticker = m.ticker AND fetched_at BETWEEN msg_time AND msg_time + INTERVAL 2 MINUTE
QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_offset ORDER BY fetched_at, fetch_id) = 1
