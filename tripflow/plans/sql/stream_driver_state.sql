SELECT driver_id, count(*) OVER (PARTITION BY driver_id) AS rides, event_time, city, status,
       dropoff_ts
FROM {{topic_rides}}
WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY driver_id ORDER BY event_time DESC, topic_partition DESC, msg_offset DESC
) = 1
