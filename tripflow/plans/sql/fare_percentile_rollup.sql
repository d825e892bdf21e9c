WITH levels AS (
    SELECT ['day_city', 'day', 'city', 'total'][grouping(event_date, city) + 1] AS report_level,
           event_date, city, count(*) AS rides, list(fare ORDER BY fare) AS sorted
    FROM (SELECT *, event_time::DATE AS event_date FROM {{archived_rides}})
    GROUP BY ROLLUP (city, event_date)
)
SELECT report_level, event_date, city, rides, sorted[(50 * rides + 99) // 100] AS p50_fare,
       sorted[(95 * rides + 99) // 100] AS p95_fare, sorted[(99 * rides + 99) // 100] AS p99_fare
FROM levels
WHERE rides > 0
