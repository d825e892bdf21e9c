SELECT DISTINCT driver_id, pickup_ts, dropoff_ts
FROM {{archived_rides}}
WHERE driver_id IS NOT NULL AND dropoff_ts > pickup_ts
