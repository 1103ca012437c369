SELECT * FROM input_tickets
ORDER BY delivered_at DESC, id, license_plate, officer_id, recorded_mph_over_limit, school_zone_ind,
    speed_limit, ticket_time, work_zone_ind
LIMIT 5
