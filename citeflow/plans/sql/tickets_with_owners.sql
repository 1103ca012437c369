SELECT valid.id, ticket_time, license_plate, vin, person_id,
    first_name AS owner_first_name, last_name AS owner_last_name, fee
FROM valid JOIN automobiles USING (license_plate) JOIN people ON people.id = person_id
