SELECT status, count(*) AS rides, avg(fare) AS avg_fare
FROM {{topic_rides}}
WHERE event_time > (SELECT max(broker_ts) AT TIME ZONE 'UTC' FROM ride_messages) - INTERVAL 1 HOUR
GROUP BY status
