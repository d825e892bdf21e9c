-- Every message with its ride fields. Times are zone-less UTC here and in all other statements.
WITH decoded AS (
    SELECT topic_partition, msg_offset, broker_ts AT TIME ZONE 'UTC' AS broker_ts,
           coalesce(octet_length(payload), 0)::BIGINT AS payload_bytes,
           try(decode(payload)) AS text
    FROM ride_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) AND ltrim(text) LIKE '{%' THEN text::JSON END AS body
    FROM decoded
), time_texts AS (
    SELECT *, [
        CASE
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                THEN try_cast(t AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT[\d:.]+') THEN try_cast(t AS TIMESTAMP)
        END
        FOR t IN [body ->> 'event_time', body ->> 'pickup_ts', body ->> 'dropoff_ts']
    ] AS times, try_cast((body -> 'fare')::VARCHAR AS DOUBLE) AS amount
    FROM objects
)
SELECT topic_partition, msg_offset, broker_ts, payload_bytes, body,
       times[1] AS event_time,
       CASE WHEN json_type(body, 'ride_id') LIKE '%BIGINT'
            THEN try_cast(body ->> 'ride_id' AS BIGINT) END AS ride_id,
       CASE WHEN json_type(body, 'driver_id') LIKE '%BIGINT'
            THEN try_cast(body ->> 'driver_id' AS BIGINT) END AS driver_id,
       body ->> 'city' AS city,
       times[2] AS pickup_ts,
       times[3] AS dropoff_ts,
       CASE WHEN isfinite(amount) THEN amount END AS fare,
       body ->> 'status' AS status
FROM time_texts
