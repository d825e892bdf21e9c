WITH kept AS {{metrics_lookback}}, series AS (
    SELECT city, window_start, coalesce(sum(events), 0) AS events,
           row_number() OVER (PARTITION BY city ORDER BY window_start DESC) AS age
    FROM kept
    GROUP BY city, window_start
), smoothed AS (
    SELECT city, avg(events) AS events_smoothed FROM series WHERE age <= 5 GROUP BY city
), durations AS (
    SELECT city, avg(avg_duration_sec) AS avg_duration_sec FROM kept GROUP BY city
), cards AS {{latest_kpis}}
SELECT city, latest.events AS latest_events, latest.avg_fare AS latest_avg_fare,
       latest.p95_fare AS latest_p95_fare, events_smoothed, durations.avg_duration_sec,
       (SELECT total_events FROM cards) AS total_events,
       (SELECT active_cities FROM cards) AS active_cities,
       (SELECT avg_fare FROM cards) AS kpi_avg_fare,
       (SELECT p95_fare FROM cards) AS kpi_p95_fare,
       (SELECT avg_duration_sec FROM cards) AS kpi_avg_duration_sec
FROM smoothed JOIN durations USING (city)
LEFT JOIN {{latest_city_comparison}} AS latest USING (city)
