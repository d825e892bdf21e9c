SELECT city, row_number() OVER (ORDER BY city) AS sort_position FROM minute_metrics GROUP BY city
