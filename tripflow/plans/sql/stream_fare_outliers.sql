WITH limits AS (
    SELECT city, list(fare ORDER BY fare)[(99 * count(*) + 99) // 100] AS fare_limit
    FROM ride_archive
    GROUP BY city
)
SELECT topic_partition, msg_offset, event_time, driver_id, city, fare, fare_limit
FROM {{topic_rides}} JOIN limits USING (city)
WHERE fare > fare_limit
