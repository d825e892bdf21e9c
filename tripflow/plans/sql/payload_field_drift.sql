WITH members AS (
    SELECT topic_partition, msg_offset, broker_ts, member.key AS field_name,
           arg_max(member.type, member.id) AS kind
    FROM {{parsed_messages}}, json_each(body) AS member
    GROUP BY ALL
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
            ELSE 'number' END AS json_type,
       field_name IN ('event_time', 'ride_id', 'driver_id', 'city', 'pickup_ts', 'dropoff_ts',
                      'fare', 'status') AS declared,
       count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM members
GROUP BY ALL
