SELECT event_time::DATE AS event_date, count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added, count(*) AS rows_after,
       round(sum(fare::DECIMAL(18, 8)), 2)::DOUBLE AS fare_total
FROM (
    SELECT event_time, fare, false AS added FROM {{archived_rides}}
    UNION ALL
    SELECT event_time, fare, true FROM {{topic_rides}}
)
GROUP BY event_date
