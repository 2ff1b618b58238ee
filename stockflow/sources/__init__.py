"""Data sources: input tables, ticker lists, the message broker and the data provider."""
