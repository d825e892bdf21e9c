WITH cities AS (
    SELECT city, sum((avg_duration_sec * 1e4)::BIGINT)::DOUBLE / (count(avg_duration_sec) * 1e4)
                 AS mean
    FROM minute_metrics
    GROUP BY city
)
SELECT city, mean AS avg_duration_sec,
       row_number() OVER (ORDER BY mean NULLS LAST, city) AS sort_position
FROM cities
