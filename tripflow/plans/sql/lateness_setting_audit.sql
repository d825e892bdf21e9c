WITH messages AS (
    SELECT time_bucket(INTERVAL 5 SECOND, broker_ts) AS batch_start, city, fare,
           CASE WHEN city IS NOT NULL AND fare IS NOT NULL THEN event_time END AS ride_time
    FROM {{parsed_messages}}
), batches AS (
    SELECT batch_start, max(max(ride_time)) OVER (
        ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
    ) AS seen
    FROM messages
    GROUP BY batch_start
), rides AS (
    SELECT city, date_trunc('minute', ride_time) AS window_start,
           epoch(seen - date_trunc('minute', ride_time)) - 60 AS overdue
    FROM messages JOIN batches USING (batch_start)
    WHERE ride_time IS NOT NULL
)
SELECT limit_sec::BIGINT AS limit_sec, (SELECT count(*) FROM rides) AS rides,
       (SELECT count(*) FROM rides WHERE overdue >= limit_sec) AS lost_rides,
       (SELECT count(DISTINCT (city, window_start)) FROM rides WHERE overdue >= limit_sec)
           AS affected_windows
FROM (VALUES (0), (30), (60), (300), (3600)) AS limits (limit_sec)
