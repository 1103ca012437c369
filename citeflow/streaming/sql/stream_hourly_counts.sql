SELECT date_trunc('hour', issued_at) AS hour_start,
    count(*) FILTER (delivered_at <= issued_at + INTERVAL 24 HOUR) AS on_time_tickets,
    count(*) FILTER (delivered_at > issued_at + INTERVAL 24 HOUR) AS late_tickets
FROM dated
WHERE has_clock
GROUP BY ALL
