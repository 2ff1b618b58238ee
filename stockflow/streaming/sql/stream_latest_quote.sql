SELECT * FROM ${latest_polled_bars} QUALIFY bar_time = max(bar_time) OVER (PARTITION BY ticker)
