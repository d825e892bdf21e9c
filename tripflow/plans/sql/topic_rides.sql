SELECT *, (epoch(date_trunc('second', dropoff_ts)) - epoch(date_trunc('second', pickup_ts)))
          AS duration_sec
FROM {{parsed_messages}}
WHERE event_time IS NOT NULL AND city IS NOT NULL AND fare IS NOT NULL
