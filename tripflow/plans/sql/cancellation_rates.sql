WITH cities AS (
    SELECT city, count(*) AS rides, count(*) FILTER (status = 'cancelled') AS cancelled,
           count(*) FILTER (status = 'completed') AS completed
    FROM ride_archive
    GROUP BY city
)
SELECT *, cancelled / rides AS cancellation_rate, completed / rides AS completion_rate,
       rank() OVER (ORDER BY cancelled / rides DESC) AS rate_rank
FROM cities
