WITH mentions AS ${article_mentions},
coverage AS (SELECT ticker, count(*) AS n FROM mentions GROUP BY ticker)
SELECT a AS ticker_a, b AS ticker_b, weight AS together, x.n AS articles_a, y.n AS articles_b,
       weight / (x.n + y.n - weight) AS jaccard,
       weight * (SELECT count(DISTINCT url) FROM mentions) / (x.n * y.n) AS lift
FROM ${co_mention_weights} JOIN coverage x ON x.ticker = a JOIN coverage y ON y.ticker = b
WHERE a < b AND weight >= 2
