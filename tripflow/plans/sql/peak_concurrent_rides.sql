WITH changes AS (
    SELECT city, unnest([pickup_ts, dropoff_ts]) AS instant, unnest([1, -1]) AS step
    FROM {{archived_rides}}
    WHERE dropoff_ts > pickup_ts
), stretches AS (
    SELECT city, instant AS begins, lead(instant) OVER w AS ends, sum(sum(step)) OVER w AS rides
    FROM changes
    GROUP BY city, instant
    WINDOW w AS (PARTITION BY city ORDER BY instant)
), pieces AS (
    SELECT *, unnest(range(begins::DATE::TIMESTAMP, ends, INTERVAL 1 DAY)) AS midnight
    FROM stretches
    WHERE rides > 0
)
SELECT midnight::DATE AS ride_date, city, rides::BIGINT AS peak_rides,
       greatest(begins, midnight) AS peak_at
FROM pieces
QUALIFY row_number() OVER (PARTITION BY city, midnight ORDER BY rides DESC, begins) = 1
