WITH trips AS {{distinct_trips}}, judged AS (
    SELECT *, EXISTS (
        SELECT 1
        FROM trips AS other
        WHERE other.driver_id = trip.driver_id
          AND other.pickup_ts < trip.dropoff_ts AND trip.pickup_ts < other.dropoff_ts
          AND (other.pickup_ts <> trip.pickup_ts OR other.dropoff_ts <> trip.dropoff_ts)
    ) AS clashes
    FROM trips AS trip
)
SELECT driver_id, count(*) AS trips, count(*) FILTER (clashes) AS overlapping_trips,
       min(pickup_ts) FILTER (clashes) AS first_overlap_pickup
FROM judged
GROUP BY driver_id
HAVING bool_or(clashes)
