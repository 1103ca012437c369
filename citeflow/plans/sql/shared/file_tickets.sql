SELECT * EXCLUDE (e),
    e ->> '$.id' AS id,
    e ->> '$.license_plate' AS license_plate,
    e ->> '$.officer_id' AS officer_id,
    CASE WHEN json_type(e, '$.recorded_mph_over_limit') LIKE '%BIGINT'
         THEN TRY_CAST(e ->> '$.recorded_mph_over_limit' AS BIGINT) END AS recorded_mph_over_limit,
    CASE WHEN json_type(e, '$.school_zone_ind') = 'BOOLEAN'
         THEN (e ->> '$.school_zone_ind') = 'true' END AS school_zone_ind,
    CASE WHEN json_type(e, '$.speed_limit') LIKE '%BIGINT'
         THEN TRY_CAST(e ->> '$.speed_limit' AS BIGINT) END AS speed_limit,
    e ->> '$.ticket_time' AS ticket_time,
    CASE WHEN json_type(e, '$.work_zone_ind') = 'BOOLEAN'
         THEN (e ->> '$.work_zone_ind') = 'true' END AS work_zone_ind
FROM ticket_elements
