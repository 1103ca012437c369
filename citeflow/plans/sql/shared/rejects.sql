SELECT id, license_plate, recorded_mph_over_limit, speed_limit, ticket_time, validation_errors
FROM explained
WHERE NOT is_valid
