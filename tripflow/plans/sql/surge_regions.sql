WITH RECURSIVE cells AS (
    SELECT zone_id, time_bucket(INTERVAL 10 MINUTE, request_ts) AS window_start,
           count(*) AS requests, max(surge_multiplier) AS peak,
           row_number() OVER (ORDER BY window_start, zone_id) AS cell
    FROM {{distinct_requests}}
    WHERE zone_id IS NOT NULL
    GROUP BY zone_id, window_start
    HAVING peak >= 1.5
), links AS (
    SELECT a.cell, b.cell AS other
    FROM cells AS a
    JOIN {{two_way_borders}} AS border ON border.zone_id = a.zone_id
    JOIN cells AS b ON b.zone_id = border.neighbor_id AND b.window_start = a.window_start
    UNION
    SELECT a.cell, b.cell
    FROM cells AS a JOIN cells AS b USING (zone_id)
    WHERE abs(epoch(a.window_start) - epoch(b.window_start)) = 600
), reach AS (
    SELECT cell AS origin, cell FROM cells
    UNION
    SELECT origin, other FROM reach JOIN links USING (cell)
), regions AS (
    SELECT cell, min(origin) AS region FROM reach GROUP BY cell
)
SELECT min(window_start) AS region_start, arg_min(zone_id, cell) AS first_zone_id,
       max(window_start) + INTERVAL 10 MINUTE AS region_end, count(DISTINCT zone_id) AS zones,
       count(*) AS cells, sum(requests)::BIGINT AS requests, max(peak) AS peak_multiplier
FROM cells JOIN regions USING (cell)
GROUP BY region
