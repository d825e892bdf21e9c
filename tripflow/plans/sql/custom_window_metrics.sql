SELECT time_bucket(INTERVAL 5 MINUTE, request_ts AT TIME ZONE 'UTC') AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, zone_id, count(*) AS requests,
       avg(fare) AS avg_fare
FROM ride_requests
GROUP BY window_start, zone_id
