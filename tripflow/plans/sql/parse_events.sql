SELECT topic_partition, msg_offset, event_time, ride_id, driver_id, city, pickup_ts, dropoff_ts,
       fare, status
FROM {{parsed_messages}}
