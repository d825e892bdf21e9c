SELECT *, dense_rank() OVER (ORDER BY window_start) AS window_no
FROM minute_metrics
WHERE window_start >= (SELECT max(window_start) - INTERVAL 14 MINUTE FROM minute_metrics)
