SELECT date_trunc('minute', event_time) AS window_start, count(*) AS rides,
       count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status = 'cancelled') AS cancelled,
       count(*) FILTER (status = 'active') AS active,
       count(*) FILTER (coalesce(status, '') NOT IN ('completed', 'cancelled', 'active')) AS other
FROM {{topic_rides}}
GROUP BY window_start
