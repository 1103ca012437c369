SELECT id, ticket_time, license_plate, vin, person_id, fee
FROM valid JOIN automobiles USING (license_plate)
