SELECT topic_partition, lag(msg_offset) OVER w + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER w - 1 AS lost_messages,
       (lag(broker_ts) OVER w) AT TIME ZONE 'UTC' AS before_ts,
       broker_ts AT TIME ZONE 'UTC' AS after_ts
FROM ride_messages
WINDOW w AS (PARTITION BY topic_partition ORDER BY msg_offset)
QUALIFY lost_messages > 0
