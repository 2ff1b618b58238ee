SELECT coalesce(ticker, 'NA') AS ticker, strftime(news_date, '%d/%m/%Y') AS "timestamp",
       coalesce(sentiment, 'NA') AS sentiment
FROM news_sentiment
