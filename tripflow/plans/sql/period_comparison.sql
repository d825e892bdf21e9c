WITH weeks AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, city, count(*) AS rides,
           round(sum(fare::DECIMAL(18, 8)) FILTER (status = 'completed'), 2)::DOUBLE AS revenue,
           count(*) FILTER (status = 'cancelled') AS cancellations
    FROM {{archived_rides}}
    GROUP BY ALL
), pairs AS (
    SELECT week_start, city, coalesce(a.rides, 0) AS rides, coalesce(a.revenue, 0) AS revenue,
           coalesce(a.cancellations, 0) AS cancellations, coalesce(b.rides, 0) AS prev_rides,
           coalesce(b.revenue, 0) AS prev_revenue,
           coalesce(b.cancellations, 0) AS prev_cancellations
    FROM weeks AS a
    FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weeks) AS b
        USING (week_start, city)
)
SELECT *, 100 * (rides - prev_rides) / nullif(prev_rides, 0) AS rides_change_pct,
       100 * (revenue - prev_revenue) / nullif(prev_revenue, 0) AS revenue_change_pct,
       100 * (cancellations - prev_cancellations) / nullif(prev_cancellations, 0)
           AS cancellations_change_pct
FROM pairs
WHERE week_start <= (SELECT max(week_start) FROM weeks)
