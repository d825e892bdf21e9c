-- The topic's rides in quarter-hour batches, and whether each is within the lateness limit.
WITH messages AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, broker_ts) AS batch_start, city, fare,
           CASE WHEN city IS NOT NULL AND fare IS NOT NULL THEN event_time END AS ride_time
    FROM {{parsed_messages}}
), batches AS (
    SELECT batch_start, max(max(ride_time)) OVER (
        ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
    ) AS seen
    FROM messages
    GROUP BY batch_start
)
SELECT batch_start, date_trunc('minute', ride_time) AS window_start, city, fare,
       coalesce(date_trunc('minute', ride_time) + INTERVAL 90 SECOND > seen, true) AS counted
FROM messages JOIN batches USING (batch_start)
WHERE ride_time IS NOT NULL
