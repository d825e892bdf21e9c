WITH hours AS (
    SELECT date_trunc('hour', request_ts) AS hour_start, city, count(*) AS requests,
           count(*) FILTER (surge_multiplier > 1) AS surged_requests,
           avg(surge_multiplier) AS avg_multiplier, max(surge_multiplier) AS max_multiplier
    FROM {{distinct_requests}}
    WHERE surge_multiplier IS NOT NULL
    GROUP BY ALL
)
SELECT today.*, earlier.avg_multiplier AS day_before_avg_multiplier
FROM hours AS today
LEFT JOIN hours AS earlier
    ON earlier.city = today.city AND earlier.hour_start = today.hour_start - INTERVAL 24 HOUR
