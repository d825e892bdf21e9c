WITH demand AS (
    SELECT date_trunc('hour', request_ts) AS hour_start, zone_id,
           max(surge_multiplier) AS peak_multiplier, count(*) AS requests
    FROM {{distinct_requests}}
    GROUP BY ALL
), shifts AS (
    SELECT date_trunc('hour', report_ts AT TIME ZONE 'UTC') AS hour_start, zone_id, driver_id
    FROM driver_positions
    WHERE state IN ('free', 'busy')
), supply AS (
    SELECT hour_start, zone_id, count(*) AS nearby_drivers
    FROM (
        SELECT * FROM shifts
        UNION
        SELECT hour_start, neighbor_id, driver_id FROM shifts JOIN {{two_way_borders}} USING (zone_id)
    )
    GROUP BY ALL
), hours AS (
    SELECT hour_start, zone_id, peak_multiplier, coalesce(requests, 0) AS requests,
           coalesce(nearby_drivers, 0) AS nearby_drivers
    FROM demand FULL JOIN supply USING (hour_start, zone_id)
), surges AS (
    SELECT surge.*, coalesce(sum(earlier.requests), 0) AS week_requests,
           coalesce(sum(earlier.nearby_drivers), 0) AS week_drivers
    FROM hours AS surge
    LEFT JOIN hours AS earlier ON earlier.zone_id = surge.zone_id
        AND hour(earlier.hour_start) = hour(surge.hour_start)
        AND date_diff('day', earlier.hour_start, surge.hour_start) BETWEEN 1 AND 7
    WHERE surge.peak_multiplier >= 1.5 AND surge.zone_id IS NOT NULL
      AND surge.hour_start::DATE >= (SELECT min(hour_start)::DATE + 7 FROM demand)
    GROUP BY ALL
), judged AS (
    SELECT *,
           70 * requests >= 14 * week_requests
               AND 7 * requests - week_requests >= 2 * sqrt(7 * week_requests + 49) AS crowded,
           70 * nearby_drivers <= 6 * week_drivers
               AND week_drivers - 7 * nearby_drivers >= 2 * sqrt(7 * week_drivers + 49)
               AND requests * week_drivers > week_requests * nearby_drivers AS short
    FROM surges
)
SELECT hour_start, zone_id, peak_multiplier, requests, nearby_drivers,
       week_requests / 7 AS usual_requests, week_drivers / 7 AS usual_nearby_drivers,
       CASE WHEN crowded AND short THEN 'both' WHEN crowded THEN 'demand'
            WHEN short THEN 'supply' ELSE 'unclear' END AS cause
FROM judged
