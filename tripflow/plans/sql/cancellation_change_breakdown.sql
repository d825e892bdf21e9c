WITH requests AS (
    SELECT *, date_diff('day', date_trunc('week', request_ts),
                        date_trunc('week', max(request_ts) OVER ())) // 7 AS weeks_back
    FROM {{distinct_requests}}
), segments AS (
    SELECT weeks_back, unnest(['city', 'cancelled_by', 'hour']) AS dimension,
           unnest([city, cancelled_by, strftime(request_ts, '%H')]) AS segment
    FROM requests
    WHERE status = 'cancelled' AND weeks_back <= 1
), counts AS (
    SELECT dimension, segment, count(*) FILTER (weeks_back = 0) AS this_week,
           count(*) FILTER (weeks_back = 1) AS last_week
    FROM segments
    GROUP BY ALL
)
SELECT *, this_week - last_week AS difference,
       (this_week - last_week)
           / nullif(sum(this_week - last_week) OVER (PARTITION BY dimension), 0) AS share_of_change
FROM counts
