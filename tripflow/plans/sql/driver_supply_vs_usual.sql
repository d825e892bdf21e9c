WITH hours AS (
    SELECT city, date_trunc('hour', event_time) AS hour_start, count(DISTINCT driver_id) AS drivers
    FROM {{archived_rides}}
    GROUP BY ALL
), calendar AS (
    SELECT city, unnest((
        SELECT generate_series(min(hour_start)::DATE::TIMESTAMP, max(hour_start), INTERVAL 1 HOUR)
        FROM hours
    )) AS hour_start
    FROM (SELECT DISTINCT city FROM hours)
), compared AS (
    SELECT hour_start, city, coalesce(drivers, 0) AS active_drivers,
           avg(coalesce(drivers, 0)) OVER w AS usual_drivers
    FROM calendar LEFT JOIN hours USING (city, hour_start)
    WINDOW w AS (
        PARTITION BY city, hour(hour_start) ORDER BY hour_start
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER w = 7
)
SELECT *, active_drivers / nullif(usual_drivers, 0) AS supply_ratio
FROM compared
WHERE active_drivers > 0 OR usual_drivers > 0
