-- The rows of `lines` with their numbers typed, and whether all five are well formed.
SELECT *,
       regexp_full_match(array_to_string(cells[2:6], ';'),
                         '([0-9]{1,14}([.][0-9]{1,4})?;){4}[0-9]{1,18}') AS numbers_ok,
       try_cast(cells[2] AS DECIMAL(18, 4)) AS open_price,
       try_cast(cells[3] AS DECIMAL(18, 4)) AS high_price,
       try_cast(cells[4] AS DECIMAL(18, 4)) AS low_price,
       try_cast(cells[5] AS DECIMAL(18, 4)) AS close_price,
       try_cast(cells[6] AS BIGINT) AS volume
FROM lines
