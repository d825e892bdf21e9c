SELECT DISTINCT event_time, ride_id, driver_id, city, pickup_ts, dropoff_ts, fare, status
FROM {{topic_rides}}
