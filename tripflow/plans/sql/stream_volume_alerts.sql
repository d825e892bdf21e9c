WITH windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, broker_ts) AS window_start, city, count(*) AS rides,
           max(broker_ts) AS newest
    FROM {{topic_rides}}
    GROUP BY ALL
), pairs AS (
    SELECT earlier.window_start + INTERVAL 5 MINUTE AS window_start, earlier.city,
           coalesce(later.rides, 0) AS rides, earlier.rides AS previous_rides
    FROM windows AS earlier
    LEFT JOIN windows AS later ON later.city = earlier.city
        AND later.window_start = earlier.window_start + INTERVAL 5 MINUTE
)
SELECT *, (previous_rides - rides) / previous_rides AS drop_ratio
FROM pairs
WHERE previous_rides >= 5 AND 10 * rides <= 6 * previous_rides
  AND window_start + INTERVAL 5 MINUTE <= (SELECT max(newest) FROM windows)
