SELECT loaded_at::DATE AS ingest_date, * FROM minute_bars WHERE loaded_at::DATE = DATE '2024-02-29'
