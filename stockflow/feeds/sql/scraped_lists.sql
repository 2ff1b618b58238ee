-- The list of each run whose latest page is sound. Covers flat elements and the common entities.
WITH latest AS (
    SELECT * FROM ranking_pages
    QUALIFY row_number() OVER (PARTITION BY board_id, run_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
scraped AS (
    SELECT board_id, run_date,
           list_transform(
               regexp_extract_all(
                   regexp_replace(coalesce(body, ''), '(?s)<!--.*?-->', ' ', 'g'),
                   '(?s)<div\s[^>]*?class=["''](?:[^"'']*\s)?company-code[\s"''][^>]*>(.*?)</div>', 1),
               lambda element: regexp_extract_all(
                   replace(regexp_replace(element, '<[^>]*>|&nbsp;', ' ', 'g'), '&amp;', '&'),
                   '[^\t-\r\x{85}\p{Z}]+')[2]
           ) AS found
    FROM latest WHERE http_status < 400
)
SELECT board_id, run_date, found[1:50] AS tickers FROM scraped WHERE list_count(found) = len(found)
