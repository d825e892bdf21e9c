WITH lines AS (
    SELECT city, count(*) AS rides, count(DISTINCT duration_sec) >= 3 AS determined,
           min(fare) < max(fare) AS fares_differ,
           regr_intercept(fare, duration_sec / 60) AS intercept,
           regr_slope(fare, duration_sec / 60) AS slope, regr_r2(fare, duration_sec / 60) AS r2
    FROM {{metered_rides}}
    GROUP BY city
)
SELECT city, rides, CASE WHEN determined THEN intercept END AS base_fare,
       CASE WHEN determined THEN slope END AS fare_per_minute,
       CASE WHEN determined AND fares_differ THEN r2 END AS r_squared
FROM lines
