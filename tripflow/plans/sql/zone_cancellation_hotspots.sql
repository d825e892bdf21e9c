WITH hours AS (
    SELECT request_ts::DATE AS request_date, zone_id, hour(request_ts) AS clock_hour,
           count(*) AS requests, count(*) FILTER (status = 'cancelled') AS cancelled
    FROM {{distinct_requests}}
    WHERE zone_id IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT request_date, zone_id, sum(requests)::BIGINT AS requests,
           sum(cancelled)::BIGINT AS cancellations,
           first(clock_hour ORDER BY cancelled DESC, clock_hour) AS peak_hour
    FROM hours
    GROUP BY request_date, zone_id
)
SELECT request_date, zone_id,
       row_number() OVER (PARTITION BY request_date ORDER BY cancellations DESC, zone_id)
           AS sort_position,
       city, zone_name, requests, cancellations, cancellations / requests AS cancellation_rate,
       peak_hour
FROM days LEFT JOIN city_zones USING (zone_id)
WHERE cancellations > 0
QUALIFY sort_position <= 10
