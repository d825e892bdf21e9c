SELECT window_start, window_end, city, events, avg_fare, p95_fare, avg_duration_sec,
       batch_id AS last_batch_id
FROM (SELECT * FROM minute_metrics UNION ALL BY NAME SELECT * FROM metric_updates)
QUALIFY row_number() OVER (
    PARTITION BY window_start, window_end, city ORDER BY batch_id DESC NULLS LAST
) = 1
