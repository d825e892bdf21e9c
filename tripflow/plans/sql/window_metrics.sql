-- Percentiles are exact here. The query's sketch equals them below 5,000 values per group.
-- Means are taken in integer units of 1e-8 and rounded to hundredths, halves away from zero.
WITH sums AS (
    SELECT date_trunc('minute', event_time) AS window_start, city, count(*) AS events,
           sum((fare * 1e8)::HUGEINT) AS fares, list(fare ORDER BY fare) AS sorted_fares,
           sum((duration_sec * 1e8)::HUGEINT) AS seconds, count(duration_sec) AS timed
    FROM {{topic_rides}}
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, city, events,
       sign(fares) * ((abs(fares) + events * 500000) // (events * 1000000)) / 100 AS avg_fare,
       round(sorted_fares[(95 * events + 99) // 100]::DECIMAL(18, 8), 2)::DOUBLE AS p95_fare,
       sign(seconds) * ((abs(seconds) + timed * 500000) // (timed * 1000000)) / 100
           AS avg_duration_sec
FROM sums
