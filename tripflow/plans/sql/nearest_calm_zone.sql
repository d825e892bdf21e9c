WITH RECURSIVE zone_hours AS (
    SELECT date_trunc('hour', request_ts) AS hour_start, zone_id,
           coalesce(max(surge_multiplier) >= 1.5, false) AS surges, count(driver_id) AS drivers
    FROM {{distinct_requests}}
    WHERE zone_id IS NOT NULL
    GROUP BY ALL
), borders AS {{two_way_borders}}, paths (origin, target, hops) USING KEY (origin, target) AS (
    SELECT DISTINCT zone_id, zone_id, 0::BIGINT FROM borders
    UNION ALL
    SELECT DISTINCT paths.origin, neighbor_id, paths.hops + 1
    FROM paths JOIN borders ON borders.zone_id = paths.target
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.paths AS known
        WHERE known.origin = paths.origin AND known.target = neighbor_id
    )
), calm AS (
    SELECT hour_start, origin AS zone_id, hops, target AS calm_zone_id
    FROM zone_hours JOIN paths ON target = zone_hours.zone_id
    WHERE NOT surges AND drivers > 0
)
SELECT hour_start, zone_id, hops, calm_zone_id
FROM zone_hours LEFT JOIN calm USING (hour_start, zone_id)
WHERE surges
QUALIFY row_number() OVER (PARTITION BY hour_start, zone_id ORDER BY hops, calm_zone_id) = 1
