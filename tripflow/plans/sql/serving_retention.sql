WITH placed AS (
    SELECT *, window_start >= max(window_start) OVER () - INTERVAL 239 MINUTE AS hot
    FROM minute_metrics
)
SELECT window_start::DATE AS window_date, city, count(*) FILTER (hot) AS hot_rows,
       count(*) FILTER (NOT hot) AS cold_rows,
       coalesce(sum(events) FILTER (hot), 0)::BIGINT AS hot_events,
       coalesce(sum(events) FILTER (NOT hot), 0)::BIGINT AS cold_events
FROM placed
GROUP BY window_date, city
