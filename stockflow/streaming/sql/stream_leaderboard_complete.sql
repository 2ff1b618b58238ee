SELECT (row_number() OVER (ORDER BY count(*) DESC, ticker))::INT AS position, ticker,
       count(*) AS mentions, avg(points) AS score, max(news_date) AS last_news_date
FROM ${scored_mentions} GROUP BY ticker
QUALIFY position <= 50
