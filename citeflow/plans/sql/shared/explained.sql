SELECT *, concat_ws(', ',
    CASE WHEN id IS NULL THEN 'Missing ticket ID' END,
    CASE WHEN license_plate IS NULL THEN 'Missing license plate' END,
    CASE WHEN officer_id IS NULL THEN 'Missing officer ID' END,
    CASE WHEN speed_limit IS NULL THEN 'Missing speed limit' END,
    CASE WHEN ticket_time IS NULL THEN 'Missing timestamp' END,
    CASE WHEN year(issued_at) < 2020 THEN 'Invalid year (before 2020)' END,
    CASE WHEN year(issued_at) > 2024 THEN 'Invalid future date' END,
    CASE WHEN school_zone_ind IS NULL THEN 'Missing school zone indicator' END,
    CASE WHEN work_zone_ind IS NULL THEN 'Missing work zone indicator' END
) AS validation_errors
FROM checked
