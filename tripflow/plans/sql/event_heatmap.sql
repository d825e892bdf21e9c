SELECT strftime(window_start, '%H:%M') AS minute_label, city,
       coalesce(sum(events), 0)::BIGINT AS events
FROM minute_metrics
GROUP BY minute_label, city
