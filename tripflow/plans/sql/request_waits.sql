SELECT city, (epoch_us(pickup_ts) - epoch_us(request_ts)) / 1e6 AS wait
FROM {{distinct_requests}}
WHERE pickup_ts IS NOT NULL
