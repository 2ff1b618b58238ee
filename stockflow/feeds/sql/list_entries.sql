-- Every non-blank line of a watch list, stripped of Unicode white space.
SELECT board_id, run_date, ticker
FROM (
    SELECT board_id, run_date,
           regexp_replace(unnest(string_split(body, chr(10))),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS ticker
    FROM watch_lists
)
WHERE ticker <> ''
