SELECT unnest(['csv', 'json', 'parquet']) AS output_format, * FROM daily_bars
