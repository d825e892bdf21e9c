SELECT *, count(*) OVER w AS windows_used, avg(events) OVER w AS events_smoothed
FROM {{event_series}}
WINDOW w AS (PARTITION BY city ORDER BY epoch_us(window_start) RANGE 299999999 PRECEDING)
