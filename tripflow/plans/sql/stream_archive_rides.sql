SELECT event_time, ride_id, driver_id, city, pickup_ts, dropoff_ts, fare, status, duration_sec,
       event_time::DATE AS event_date
FROM {{topic_rides}}
