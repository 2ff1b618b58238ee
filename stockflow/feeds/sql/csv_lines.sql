-- The non-empty lines after the first of each body in `responses`, with their unquoted cells.
SELECT * EXCLUDE (body),
       list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
           lambda cell: CASE WHEN starts_with(cell, '"')
               THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(cell, '^"(?:[^"]|"")*"?', '')
               ELSE cell END
       ) AS cells
FROM (
    SELECT *, unnest(string_split_regex(body, '\r\n|\r|\n')) AS line,
           generate_subscripts(string_split_regex(body, '\r\n|\r|\n'), 1)::INT AS line_no
    FROM responses
)
WHERE line_no > 1 AND line <> ''
