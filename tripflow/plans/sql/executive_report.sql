WITH totals AS (
    SELECT ['day_city', 'day', 'city', 'total'][grouping(event_date, city) + 1] AS report_level,
           event_date, city, count(*) AS rides,
           count(*) FILTER (status = 'completed') AS completed,
           count(*) FILTER (status = 'cancelled') AS cancelled,
           round(coalesce(sum(fare::DECIMAL(18, 8)) FILTER (status = 'completed'), 0), 2)::DOUBLE
               AS revenue,
           avg(duration_sec) FILTER (status = 'completed') AS avg_duration_sec,
           count(DISTINCT driver_id) AS drivers
    FROM (SELECT *, event_time::DATE AS event_date FROM {{archived_rides}})
    GROUP BY CUBE (event_date, city)
)
SELECT report_level, event_date, city, rides, completed, cancelled, revenue,
       revenue / nullif(completed, 0) AS avg_fare, avg_duration_sec, drivers
FROM totals
WHERE rides > 0
