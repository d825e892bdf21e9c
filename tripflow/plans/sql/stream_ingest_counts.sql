SELECT time_bucket(INTERVAL 5 SECOND, broker_ts) AS interval_start, count(*) AS received,
       count(*) FILTER (event_time IS NOT NULL AND city IS NOT NULL AND fare IS NOT NULL)
           AS accepted,
       received - accepted AS rejected, sum(payload_bytes)::BIGINT AS payload_bytes
FROM {{parsed_messages}}
GROUP BY interval_start
