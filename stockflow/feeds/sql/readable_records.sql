-- Each record that names a ticker, once.
SELECT DISTINCT topic, msg_partition, msg_offset, msg_time, ticker
FROM ${decoded_messages}
WHERE ticker IS NOT NULL
