SELECT window_start, city, coalesce(sum(events), 0)::BIGINT AS events
FROM minute_metrics
GROUP BY window_start, city
