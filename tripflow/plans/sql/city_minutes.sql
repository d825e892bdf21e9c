SELECT city, date_trunc('minute', window_start) AS minute_start,
       coalesce(sum(events), 0)::BIGINT AS events
FROM minute_metrics
WHERE window_end = window_start + INTERVAL 1 MINUTE
GROUP BY city, minute_start
