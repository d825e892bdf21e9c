SELECT city, coalesce(sum(m.events), 0)::BIGINT AS events, avg(avg_fare) AS avg_fare,
       avg(p95_fare) AS p95_fare, avg(avg_duration_sec) AS avg_duration_sec,
       row_number() OVER (ORDER BY coalesce(sum(m.events), 0) DESC, city) AS sort_position
FROM {{latest_window}} AS m
GROUP BY city
