SELECT relationship, key_value,
    CASE WHEN key_value IS NULL THEN 'null_key'
         WHEN relationship = 'ticket_officer' AND key_value IN (SELECT id FROM people) THEN 'not_an_officer'
         ELSE 'unknown' END AS reason,
    child_rows
FROM (
    SELECT 'ticket_officer' AS relationship, officer_id AS key_value, count(*) AS child_rows
    FROM tickets ANTI JOIN officers ON officers.id = officer_id GROUP BY ALL
    UNION ALL
    SELECT 'ticket_plate', license_plate, count(*)
    FROM tickets ANTI JOIN automobiles USING (license_plate) GROUP BY ALL
    UNION ALL
    SELECT 'vehicle_owner', person_id, count(*)
    FROM automobiles ANTI JOIN people ON id = person_id GROUP BY ALL
)
