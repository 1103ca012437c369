SELECT person_id, first_name, last_name,
    sum(fee)::BIGINT AS total_fees_paid, count(*) AS number_of_tickets
FROM valid JOIN automobiles USING (license_plate) JOIN people ON people.id = person_id
GROUP BY ALL
