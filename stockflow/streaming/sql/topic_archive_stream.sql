SELECT unnest(['csv', 'json', 'parquet']) AS output_format, * EXCLUDE (ticker) FROM ${decoded_messages}
