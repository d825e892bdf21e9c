WITH recount AS (
    SELECT date_trunc('minute', event_time) AS window_start, city, count(*) AS rides
    FROM {{topic_rides}}
    GROUP BY ALL
), served AS (
    SELECT * FROM minute_metrics WHERE window_end = window_start + INTERVAL 1 MINUTE
)
SELECT window_start, city, coalesce(rides, 0) AS topic_events, events AS served_events,
       CASE WHEN window_end IS NULL THEN 'missing' WHEN rides IS NULL THEN 'extra'
            ELSE 'different' END AS finding
FROM recount FULL JOIN served USING (window_start, city)
WHERE coalesce(rides, 0) IS DISTINCT FROM events
  AND window_start >= (SELECT min(broker_ts) AT TIME ZONE 'UTC' FROM ride_messages)
  AND window_start <= (SELECT max(window_start) FROM minute_metrics)
