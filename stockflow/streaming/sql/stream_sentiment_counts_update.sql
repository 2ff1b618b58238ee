SELECT ticker, news_date, count(*) AS mentions, count(*) FILTER (points > 0) AS bullish,
       count(*) FILTER (points < 0) AS bearish, count(*) FILTER (points = 0) AS neutral,
       max(loaded_at) AS last_loaded_at
FROM ${scored_mentions} GROUP BY ticker, news_date
