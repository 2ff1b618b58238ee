WITH RECURSIVE mentions AS ${article_mentions},
links AS MATERIALIZED (SELECT a, b FROM ${co_mention_weights} WHERE weight >= 3),
reach AS (
    SELECT ticker, ticker AS reached FROM mentions
    UNION
    SELECT ticker, b FROM reach JOIN links ON a = reached
)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker
