SELECT date_trunc('hour', window_start) AS hour_start, city, count(*) AS windows,
       sum(m.events)::BIGINT AS events,
       sum(m.avg_fare * m.events) / sum(m.events) FILTER (m.avg_fare IS NOT NULL) AS avg_fare,
       sum(m.avg_duration_sec * m.events) / sum(m.events) FILTER (m.avg_duration_sec IS NOT NULL)
           AS avg_duration_sec,
       max(p95_fare) AS max_p95_fare
FROM minute_metrics AS m
WHERE window_end = window_start + INTERVAL 1 MINUTE AND m.events > 0
GROUP BY hour_start, city
