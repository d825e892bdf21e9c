WITH running AS (
    SELECT batch_start, window_start, city, (sum(count(*)) OVER w)::BIGINT AS events,
           sum(sum((fare * 1e8)::HUGEINT)) OVER w AS fares
    FROM {{quarter_hour_rides}}
    WHERE counted
    GROUP BY batch_start, window_start, city
    WINDOW w AS (PARTITION BY window_start, city ORDER BY batch_start)
)
SELECT batch_start, window_start, city, events,
       sign(fares) * ((abs(fares) + events * 500000) // (events * 1000000)) / 100 AS avg_fare
FROM running
