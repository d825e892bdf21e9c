WITH first_run AS (
    SELECT date_trunc('minute', event_time) AS window_start, city, count(*) AS rides
    FROM {{topic_rides}}
    WHERE 2 * epoch_us(broker_ts)
          <= (SELECT epoch_us(min(broker_ts)) + epoch_us(max(broker_ts)) FROM ride_messages)
    GROUP BY ALL
)
SELECT window_start, city, coalesce(rides, 0) AS events_at_stop, events, avg_fare,
       events AS archived_rides
FROM {{window_metrics}} LEFT JOIN first_run USING (window_start, city)
