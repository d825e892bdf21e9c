SELECT window_start, coalesce(sum(events), 0)::BIGINT AS total_events,
       count(DISTINCT city) AS active_cities, avg(m.avg_fare) AS avg_fare,
       avg(p95_fare) AS p95_fare, avg(m.avg_duration_sec) AS avg_duration_sec,
       sum(m.avg_fare * events) / nullif(sum(events) FILTER (m.avg_fare IS NOT NULL), 0)
           AS weighted_avg_fare,
       sum(m.avg_duration_sec * events)
           / nullif(sum(events) FILTER (m.avg_duration_sec IS NOT NULL), 0)
           AS weighted_avg_duration_sec
FROM {{latest_window}} AS m
GROUP BY window_start
