-- Percentiles are exact here. The query's sketch equals them below 5,000 values per group.
WITH cities AS (
    SELECT city, count(*) AS requests, avg(wait) AS avg_wait_sec, list(wait ORDER BY wait) AS sorted
    FROM {{request_waits}}
    GROUP BY city
)
SELECT city, requests, avg_wait_sec, sorted[(50 * requests + 99) // 100] AS p50_wait_sec,
       sorted[(90 * requests + 99) // 100] AS p90_wait_sec,
       sorted[(95 * requests + 99) // 100] AS p95_wait_sec
FROM cities
