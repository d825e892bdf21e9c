SELECT DISTINCT * REPLACE (
    request_ts AT TIME ZONE 'UTC' AS request_ts, pickup_ts AT TIME ZONE 'UTC' AS pickup_ts
)
FROM ride_requests
