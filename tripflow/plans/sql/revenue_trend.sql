WITH hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, city, count(*) AS rides,
           round(sum(fare::DECIMAL(18, 8)), 2) AS fares
    FROM {{archived_rides}}
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT hour_start, city, rides, fares::DOUBLE AS revenue, fares::DOUBLE / rides AS avg_fare,
       lag(hour_start) OVER w AS previous_hour_start,
       (fares - lag(fares) OVER w)::DOUBLE AS revenue_change
FROM hours
WINDOW w AS (PARTITION BY city ORDER BY hour_start)
