SELECT *, CASE WHEN ride_id IS NOT NULL THEN count(*) OVER (PARTITION BY ride_id) END
          AS rides_with_id
FROM (SELECT *, count(*) AS copies FROM {{archived_rides}} GROUP BY ALL)
