WITH marked AS (
    SELECT driver_id, event_time, fare,
           event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE AS after_break
    FROM {{topic_rides}}
    WHERE driver_id IS NOT NULL
    WINDOW w AS (PARTITION BY driver_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY driver_id ORDER BY event_time)
              AS session_no
    FROM marked
)
SELECT driver_id, min(event_time) AS session_start, max(event_time) AS last_event_time,
       count(*) AS rides, round(sum(fare::DECIMAL(18, 8)), 2)::DOUBLE AS fare_total
FROM numbered
GROUP BY driver_id, session_no
