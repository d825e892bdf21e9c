SELECT window_start, window_end, city, events, avg_fare, p95_fare, avg_duration_sec
FROM metric_updates
QUALIFY row_number() OVER (PARTITION BY window_start, window_end, city ORDER BY batch_id DESC) = 1
