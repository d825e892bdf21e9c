WITH buckets AS (
    SELECT city, (floor(wait / 60) * 60)::BIGINT AS bucket_start_sec, count(*) AS requests
    FROM {{request_waits}}
    GROUP BY ALL
)
SELECT *, requests / sum(requests) OVER (PARTITION BY city) AS share,
       sum(requests) OVER (PARTITION BY city ORDER BY bucket_start_sec)
           / sum(requests) OVER (PARTITION BY city) AS cumulative_share
FROM buckets
