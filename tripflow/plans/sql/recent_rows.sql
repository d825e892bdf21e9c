SELECT *, row_number() OVER (ORDER BY window_start DESC, city, window_end) AS sort_position
FROM minute_metrics
QUALIFY sort_position <= 500
