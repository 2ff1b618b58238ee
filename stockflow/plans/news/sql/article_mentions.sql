-- Each article with each ticker that any of its copies mentions.
SELECT DISTINCT url, ticker FROM ${news_items} WHERE url IS NOT NULL AND ticker IS NOT NULL
