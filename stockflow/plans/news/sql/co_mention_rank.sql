WITH RECURSIVE mentions AS ${article_mentions},
edges AS MATERIALIZED (
    SELECT a, b, weight / sum(weight) OVER (PARTITION BY a) AS part, count(DISTINCT a) OVER () AS n
    FROM ${co_mention_weights}
),
scores AS (
    SELECT DISTINCT a AS ticker, 0::BIGINT AS neighbours, 1 / n AS score, 0 AS iteration FROM edges
    UNION ALL
    SELECT b, count(*), 0.15::DOUBLE / n + 0.85 * sum(score * part), iteration + 1
    FROM scores JOIN edges ON a = ticker WHERE iteration < 20 GROUP BY b, n, iteration
)
SELECT ticker, neighbours, score FROM scores WHERE iteration = 20
