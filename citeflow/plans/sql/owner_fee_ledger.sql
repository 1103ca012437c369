SELECT person_id, id, license_plate, issued_at, fee,
    sum(fee) OVER (PARTITION BY person_id ORDER BY issued_at)::BIGINT AS balance
FROM dated JOIN owners USING (license_plate)
