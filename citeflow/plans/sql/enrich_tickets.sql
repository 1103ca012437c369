SELECT valid.id, ticket_time, officer_id, issuer.last_name AS officer_last_name,
    issuer.profession AS officer_profession, license_plate, vin, person_id,
    keeper.first_name AS owner_first_name, keeper.last_name AS owner_last_name, fee
FROM valid
JOIN people issuer ON issuer.id = officer_id
JOIN automobiles USING (license_plate)
JOIN people keeper ON keeper.id = person_id
