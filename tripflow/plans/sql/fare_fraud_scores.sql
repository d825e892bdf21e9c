WITH expected AS (
    SELECT *, base_fare + fare_per_minute * duration_sec / 60 AS expected_fare
    FROM {{metered_rides}} JOIN {{fare_model}} USING (city)
), spreads AS (
    SELECT *, sqrt(avg(pow(fare - expected_fare, 2)) OVER (PARTITION BY city)) AS spread
    FROM expected
)
SELECT event_time, ride_id, driver_id, city, duration_sec, fare, expected_fare,
       (fare - expected_fare) / spread AS score
FROM spreads
WHERE spread >= 0.01 AND fare - expected_fare > 4 * spread
