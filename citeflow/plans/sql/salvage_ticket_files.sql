-- input_tickets = file_tickets
-- ticket_elements = cut_off_elements
SELECT file_name, position, id, license_plate, officer_id, recorded_mph_over_limit, school_zone_ind, speed_limit,
    ticket_time, work_zone_ind, is_valid
FROM checked
