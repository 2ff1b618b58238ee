WITH chosen AS (
    SELECT arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
    FROM ${movers_rankings} GROUP BY board_id, run_date
),
typed AS (
    SELECT board_id, run_date, category, position, ticker,
           try_cast(regexp_extract(price, '^-?[0-9]{1,14}([.][0-9]{1,4})?$') AS DECIMAL(18, 4)) AS price,
           try_cast(regexp_extract(change_amount, '^-?[0-9]{1,14}([.][0-9]{1,4})?$')
                    AS DECIMAL(18, 4)) AS change_amount,
           try_cast(regexp_extract(change_percentage, '^(-?[0-9]{1,14}([.][0-9]{1,4})?)%?$', 1)
                    AS DECIMAL(18, 4)) AS change_percent,
           try_cast(regexp_extract(volume, '^[0-9]{1,18}$') AS BIGINT) AS volume
    FROM ${movers_items} JOIN chosen USING (fetch_id)
)
SELECT *, ticker IS NOT NULL AND price IS NOT NULL AND change_amount IS NOT NULL
          AND change_percent IS NOT NULL AND volume IS NOT NULL AS complete
FROM typed
