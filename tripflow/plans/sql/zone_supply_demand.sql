WITH requests AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, request_ts) AS window_start, zone_id, driver_id
    FROM {{distinct_requests}}
    WHERE zone_id IS NOT NULL
), sight AS (
    SELECT * FROM {{two_way_borders}} UNION SELECT zone_id, zone_id FROM requests
), cells AS (
    SELECT window_start, zone_id, count(*) AS requests FROM requests GROUP BY ALL
)
SELECT cells.*, count(DISTINCT near.driver_id) AS nearby_drivers,
       cells.requests / nullif(count(DISTINCT near.driver_id), 0) AS requests_per_driver
FROM cells
JOIN sight ON sight.zone_id = cells.zone_id
JOIN requests AS near ON near.zone_id = sight.neighbor_id AND near.window_start = cells.window_start
GROUP BY cells.window_start, cells.zone_id, cells.requests
