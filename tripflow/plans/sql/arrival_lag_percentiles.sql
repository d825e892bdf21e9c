-- Percentiles are exact here. The query's sketch equals them below 5,000 values per group.
WITH lags AS (
    SELECT city, (epoch_us(broker_ts) - epoch_us(event_time)) / 1e6 AS lag FROM {{topic_rides}}
), cities AS (
    SELECT city, count(*) AS rides, count(*) FILTER (lag < 0.1) AS under_100ms,
           list(lag ORDER BY lag) AS sorted
    FROM lags
    GROUP BY city
)
SELECT city, rides, under_100ms, sorted[(50 * rides + 99) // 100] AS p50_lag_sec,
       sorted[(95 * rides + 99) // 100] AS p95_lag_sec,
       sorted[(99 * rides + 99) // 100] AS p99_lag_sec, sorted[rides] AS max_lag_sec
FROM cities
