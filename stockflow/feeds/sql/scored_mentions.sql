-- The stored mentions that name a ticker, with their label's score.
SELECT *, list_position(['Bearish', 'Somewhat-Bearish', 'Neutral', 'Somewhat-Bullish', 'Bullish'],
                        sentiment) - 3 AS points
FROM news_sentiment
WHERE ticker IS NOT NULL
