SELECT * FROM minute_metrics WHERE window_start = (SELECT max(window_start) FROM minute_metrics)
