SELECT window_start, city, count(*) AS archived_rides, count(*) FILTER (counted) AS counted_rides,
       count(*) FILTER (NOT counted) AS dropped_rides
FROM {{quarter_hour_rides}}
GROUP BY ALL
