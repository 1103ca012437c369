SELECT * FROM (
    SELECT license_plate, year(day)::INT AS year, id AS ticket_id, min(delivered_at) AS alerted_at
    FROM dated GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY license_plate, year ORDER BY alerted_at, ticket_id) = 3
