WITH weeks AS (
    SELECT date_trunc('week', request_ts)::DATE AS week_start, city, count(*) AS requests,
           avg((epoch_us(pickup_ts) - epoch_us(request_ts)) / 1e6) AS avg_wait_sec
    FROM {{distinct_requests}}
    WHERE pickup_ts IS NOT NULL
    GROUP BY ALL
)
SELECT weeks.*, coalesce(earlier.requests, 0) AS prev_requests,
       earlier.avg_wait_sec AS prev_avg_wait_sec,
       weeks.avg_wait_sec - earlier.avg_wait_sec AS change_sec
FROM weeks
LEFT JOIN weeks AS earlier ON earlier.city = weeks.city AND earlier.week_start + 7 = weeks.week_start
