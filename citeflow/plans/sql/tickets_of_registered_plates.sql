SELECT * EXCLUDE (delivered_at) FROM tickets WHERE license_plate IN (SELECT license_plate FROM automobiles)
