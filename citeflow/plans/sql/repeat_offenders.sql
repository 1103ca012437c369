WITH received AS (
    SELECT person_id, id, min(day) AS day FROM dated JOIN owners USING (license_plate) GROUP BY ALL
), spans AS (
    SELECT *, count(*) OVER (PARTITION BY person_id ORDER BY day
        RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND CURRENT ROW) AS in_span
    FROM received
)
SELECT person_id, count(*) AS total_tickets, max(in_span) AS worst_span_tickets,
    min(day) FILTER (in_span >= 3) AS first_reached
FROM spans
GROUP BY person_id HAVING worst_span_tickets >= 3
