-- The rows of `lines` with their first six cells as text columns.
SELECT *, nullif(cells[1], '') AS "timestamp", nullif(cells[2], '') AS "open",
       nullif(cells[3], '') AS high, nullif(cells[4], '') AS low,
       nullif(cells[5], '') AS "close", nullif(cells[6], '') AS volume
FROM lines
