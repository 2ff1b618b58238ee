-- Every fetched version of a well-formed minute bar.
SELECT * FROM ${polled_lines} WHERE len(cells) = 6 AND bar_time IS NOT NULL AND numbers_ok
