WITH newest AS (
    SELECT * FROM checked WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        delivered_at DESC, license_plate DESC, officer_id DESC, recorded_mph_over_limit DESC,
        school_zone_ind DESC, speed_limit DESC, ticket_time DESC, work_zone_ind DESC) = 1
)
SELECT row_number() OVER (ORDER BY sum(fee) DESC, person_id)::INT AS rank, person_id,
    sum(fee)::BIGINT AS total_fees_paid, count(*) AS number_of_tickets
FROM newest JOIN owners USING (license_plate)
WHERE is_valid AND is_plausible AND day IS NOT NULL AND person_id IN (SELECT id FROM people)
GROUP BY person_id
QUALIFY rank <= 10
