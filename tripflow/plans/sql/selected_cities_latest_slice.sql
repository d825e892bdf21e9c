SELECT *
FROM minute_metrics
WHERE city IN ('Tarnwick', 'São Verrim', 'Drävmark')
QUALIFY window_start = max(window_start) OVER ()
