SELECT *, avg(events) OVER (PARTITION BY city ORDER BY window_start ROWS 4 PRECEDING)
          AS events_smoothed
FROM {{event_series}}
