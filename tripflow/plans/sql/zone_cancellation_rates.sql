WITH counts AS (
    SELECT zone_id, city_zones.city, zone_name, count(request_id) AS requests,
           count(*) FILTER (status = 'cancelled') AS cancelled,
           count(*) FILTER (status = 'completed') AS completed
    FROM city_zones FULL JOIN {{distinct_requests}} USING (zone_id)
    WHERE zone_id IS NOT NULL
    GROUP BY ALL
), rates AS (
    SELECT *, cancelled / nullif(requests, 0) AS cancellation_rate,
           completed / nullif(requests, 0) AS completion_rate
    FROM counts
)
SELECT *, CASE WHEN requests > 0 THEN rank() OVER (ORDER BY cancellation_rate DESC NULLS LAST) END
              AS rate_rank
FROM rates
