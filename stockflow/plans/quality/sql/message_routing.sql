SELECT topic, msg_partition, msg_offset, m.ticker, count(DISTINCT board_id) AS boards,
       CASE WHEN m.ticker IS NULL THEN 'unreadable' WHEN count(board_id) > 0 THEN 'tracked'
            ELSE 'untracked' END AS route
FROM ${decoded_messages} m
LEFT JOIN ${list_entries} e ON e.ticker = m.ticker AND e.run_date = m.msg_time::DATE
GROUP BY topic, msg_partition, msg_offset, m.ticker
