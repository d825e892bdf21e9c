WITH changes AS (
    SELECT driver_id, unnest([pickup_ts, dropoff_ts]) AS instant, unnest([1, -1]) AS step
    FROM {{distinct_trips}}
), stretches AS (
    SELECT driver_id, instant AS begins, lead(instant) OVER w AS ends,
           sum(sum(step)) OVER w AS trips
    FROM changes
    GROUP BY driver_id, instant
    WINDOW w AS (PARTITION BY driver_id ORDER BY instant)
), pieces AS (
    SELECT *, unnest(range(date_trunc('hour', begins), ends, INTERVAL 1 HOUR)) AS hour_start
    FROM stretches
    WHERE trips > 0
)
SELECT driver_id, hour_start,
       sum(epoch_us(least(ends, hour_start + INTERVAL 1 HOUR))
           - epoch_us(greatest(begins, hour_start))) / 1e6 AS busy_sec,
       busy_sec / 3600 AS utilization
FROM pieces
GROUP BY driver_id, hour_start
