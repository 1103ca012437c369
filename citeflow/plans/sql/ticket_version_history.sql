WITH states AS (
    SELECT *, (license_plate, officer_id, recorded_mph_over_limit, school_zone_ind, speed_limit,
        ticket_time, work_zone_ind) AS state
    FROM deliveries QUALIFY seniority = min(seniority) OVER (PARTITION BY id, delivered_at)
), changed AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY delivered_at)
)
SELECT * EXCLUDE (delivered_at, is_loaded, seniority, state), row_number() OVER w::INT AS version,
    delivered_at AS valid_from, lead(delivered_at) OVER w AS valid_to
FROM changed
WINDOW w AS (PARTITION BY id ORDER BY delivered_at)
