SELECT event_time::DATE AS event_date, count(*) AS rides,
       count(*) - count(ride_id) AS null_ride_ids,
       count(*) - count(driver_id) AS null_driver_ids,
       count(*) - count(duration_sec) AS null_durations,
       count(*) FILTER (duration_sec < 0) AS negative_durations,
       count(*) FILTER (fare < 0) AS negative_fares,
       count(*) FILTER (city = '' OR city LIKE ' %' OR city LIKE '% ') AS untidy_cities,
       count(*) FILTER (coalesce(status, '') NOT IN ('completed', 'cancelled', 'active'))
           AS unknown_statuses,
       count(*) - count(DISTINCT ride) AS repeated_rows
FROM {{archived_rides}} AS ride
GROUP BY event_date
