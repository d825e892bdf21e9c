WITH windows AS (
    SELECT city, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, count(*) AS rides,
           count(*) / nullif(count(DISTINCT driver_id), 0) AS ratio
    FROM {{archived_rides}}
    GROUP BY ALL
), runs AS (
    SELECT *, epoch(window_start) / 600 - row_number() OVER (
        PARTITION BY city ORDER BY window_start
    ) AS run
    FROM windows
    WHERE ratio >= 1.25
)
SELECT city, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 10 MINUTE AS episode_end, count(*) AS windows,
       sum(rides)::BIGINT AS rides, max(ratio) AS peak_ratio
FROM runs
GROUP BY city, run
