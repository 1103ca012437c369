SELECT DISTINCT license_plate, person_id
FROM automobiles
WHERE license_plate IS NOT NULL AND person_id IS NOT NULL
