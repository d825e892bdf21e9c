SELECT *
FROM {{archived_rides}}
WHERE status = 'completed' AND fare > 0 AND duration_sec > 0 AND duration_sec <= 7200
