WITH placed AS (
    SELECT city, fare, date_trunc('minute', event_time) - to_minutes(unnest(range(5)))
                       AS window_start
    FROM {{topic_rides}}
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, city, count(*) AS rides,
       round(sum(fare::DECIMAL(18, 8)), 2)::DOUBLE AS fare_total
FROM placed
GROUP BY window_start, city
