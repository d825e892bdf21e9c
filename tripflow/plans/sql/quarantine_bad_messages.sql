SELECT topic_partition, msg_offset, broker_ts,
       CASE WHEN payload_bytes = 0 THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN event_time IS NULL THEN 'bad_event_time'
            WHEN city IS NULL THEN 'no_city'
            ELSE 'bad_fare' END AS reason,
       payload_bytes
FROM {{parsed_messages}}
WHERE event_time IS NULL OR city IS NULL OR fare IS NULL
