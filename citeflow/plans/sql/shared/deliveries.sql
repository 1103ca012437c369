-- Tickets with an id; of two versions of an id, the one with the lower seniority number wins.
SELECT *, row_number() OVER (PARTITION BY id ORDER BY
    delivered_at DESC, license_plate DESC, officer_id DESC, recorded_mph_over_limit DESC,
    school_zone_ind DESC, speed_limit DESC, ticket_time DESC, work_zone_ind DESC) AS seniority
FROM loaded_and_later
WHERE id IS NOT NULL
