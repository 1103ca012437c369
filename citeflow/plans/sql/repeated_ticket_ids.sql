SELECT id, count(*) AS copies,
    count(DISTINCT (license_plate, officer_id, recorded_mph_over_limit, school_zone_ind,
        speed_limit, ticket_time, work_zone_ind)) AS versions,
    CASE WHEN versions = 1 THEN 'resend' ELSE 'conflict' END AS kind,
    min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM input_tickets
WHERE id IS NOT NULL
GROUP BY id HAVING copies > 1
