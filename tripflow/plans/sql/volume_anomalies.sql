WITH minutes AS {{city_minutes}}, calendar AS (
    SELECT city, unnest(range(min(minute_start), (SELECT max(minute_start) FROM minutes),
                              INTERVAL 1 MINUTE)) AS minute_start
    FROM minutes
    GROUP BY city
), series AS (
    SELECT minute_start, city, coalesce(events, 0) AS rides,
           sum(coalesce(events, 0)) OVER w AS earlier, count(*) OVER w AS history
    FROM calendar LEFT JOIN minutes USING (city, minute_start)
    WINDOW w AS (PARTITION BY city ORDER BY minute_start ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT minute_start AS window_start, city, rides AS events, earlier / 5 AS baseline,
       (rides - earlier / 5) / (earlier / 5) AS change_ratio,
       if(rides > earlier / 5, 'spike', 'drop') AS direction
FROM series
WHERE history = 5 AND earlier >= 50 AND 5 * abs(5 * rides - earlier) >= 2 * earlier
