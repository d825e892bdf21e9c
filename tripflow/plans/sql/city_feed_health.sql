WITH minutes AS (
    SELECT *, coalesce(date_diff('minute', lag(minute_start) OVER w, minute_start) - 1, 0) AS gap
    FROM {{city_minutes}}
    WINDOW w AS (PARTITION BY city ORDER BY minute_start)
)
SELECT city, count(*) AS windows, max(minute_start) AS last_window_start,
       date_diff('minute', max(minute_start), (SELECT max(minute_start) FROM minutes))
           AS minutes_behind,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_minutes,
       max(gap) AS longest_gap_minutes
FROM minutes
GROUP BY city
