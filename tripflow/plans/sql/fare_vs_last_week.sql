WITH clock AS (
    SELECT (max(broker_ts) AT TIME ZONE 'UTC')::DATE AS today FROM ride_messages
), live AS (
    SELECT city, count(*) AS rides, avg(fare) AS fare
    FROM {{topic_rides}}
    WHERE event_time::DATE = (SELECT today FROM clock)
    GROUP BY city
), past AS (
    SELECT city, count(*) AS rides, avg(fare::DECIMAL(18, 8)) AS fare
    FROM {{archived_rides}}
    WHERE (SELECT today FROM clock) - event_time::DATE BETWEEN 1 AND 7
    GROUP BY city
)
SELECT city, coalesce(live.rides, 0) AS rides_today, live.fare AS avg_fare_today,
       coalesce(past.rides, 0) AS rides_last_week, past.fare AS avg_fare_last_week,
       live.fare / nullif(past.fare, 0) AS fare_ratio
FROM live FULL JOIN past USING (city)
