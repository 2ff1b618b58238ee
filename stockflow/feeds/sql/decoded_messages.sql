-- Every message row with its text and its ticker.
SELECT *,
       nullif(CASE WHEN NOT starts_with(value, '{') THEN value
                   WHEN json_type(try_cast(value AS JSON), '$.ticker') = 'VARCHAR'
                   THEN try_cast(value AS JSON) ->> '$.ticker' END, '') AS ticker
FROM (
    SELECT topic, msg_partition, msg_offset, msg_time, nullif(try(decode(msg_value)), '') AS value
    FROM topic_messages
)
