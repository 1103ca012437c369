SELECT id, officer_id, recorded_mph_over_limit, ticket_time,
    CASE WHEN is_plausible THEN 'ok' WHEN recorded_mph_over_limit < 1 THEN 'too_low'
         WHEN recorded_mph_over_limit > 100 THEN 'too_high' ELSE 'missing' END AS reading_status,
    day IS NULL AS time_unreadable
FROM valid
WHERE NOT is_plausible OR day IS NULL
