-- input_tickets = kept_tickets
WITH kept_people AS (
    SELECT * FROM (SELECT * FROM people UNION ALL BY NAME SELECT * FROM file_people) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, first_name DESC, last_name DESC, sex DESC,
        address DESC, phone_number DESC, profession DESC, company DESC, date_of_birth DESC) = 1
), kept_vehicles AS (
    SELECT * FROM (SELECT * FROM automobiles UNION ALL BY NAME SELECT * FROM file_automobiles)
    QUALIFY row_number() OVER (PARTITION BY license_plate ORDER BY file_name DESC, person_id DESC, vin DESC) = 1
)
SELECT t.id, t.day, t.license_plate, t.fee, officer.id AS officer_id, v.vin,
    owner.id AS owner_id, owner.last_name AS owner_last_name
FROM valid t
LEFT JOIN kept_people officer ON officer.id = t.officer_id AND officer.profession = 'Police Officer'
LEFT JOIN kept_vehicles v ON v.license_plate = t.license_plate
LEFT JOIN kept_people owner ON owner.id = v.person_id
