WITH responses AS (
    SELECT * FROM daily_responses WHERE http_status < 400
    QUALIFY row_number() OVER (PARTITION BY run_date, ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
lines AS (SELECT * REPLACE (string_split(line, ',') AS cells) FROM ${csv_lines}),
downloaded AS (
    SELECT ticker, try_cast(cells[1] AS DATE) AS bar_date,
           open_price, high_price, low_price, close_price, volume, run_date
    FROM ${typed_cells}
    WHERE len(cells) = 6 AND numbers_ok AND strftime(try_cast(cells[1] AS DATE), '%Y-%m-%d') = cells[1]
    QUALIFY row_number() OVER (PARTITION BY fetch_id, cells[1] ORDER BY line_no) = 1
),
versions AS (
    SELECT *, [open_price, high_price, low_price, close_price, volume] AS numbers
    FROM (SELECT * FROM downloaded UNION ALL SELECT * EXCLUDE (loaded_at), NULL FROM ${current_daily_bars})
),
changes AS (
    SELECT * FROM versions
    QUALIFY numbers IS DISTINCT FROM lag(numbers) OVER (PARTITION BY ticker, bar_date ORDER BY run_date NULLS FIRST)
)
SELECT * EXCLUDE (numbers, run_date), run_date AS changed_on
FROM changes
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY run_date DESC NULLS LAST) = 1
