SELECT event_time AT TIME ZONE 'UTC' AS event_time, ride_id, driver_id, city,
       pickup_ts AT TIME ZONE 'UTC' AS pickup_ts, dropoff_ts AT TIME ZONE 'UTC' AS dropoff_ts,
       fare, status, duration_sec
FROM ride_archive
