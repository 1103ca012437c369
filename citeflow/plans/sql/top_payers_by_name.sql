WITH named AS (
    SELECT DISTINCT license_plate, person_id, first_name, last_name
    FROM owners JOIN person_details ON id = person_id
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
        AND license_plate IN (SELECT license_plate FROM valid)
), charged AS (
    SELECT first_name, last_name, sum(fee)::BIGINT AS total_fees_paid, count(*) AS number_of_tickets
    FROM valid JOIN (SELECT DISTINCT license_plate, first_name, last_name FROM named) USING (license_plate)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total_fees_paid DESC, first_name, last_name)::INT AS rank,
    first_name, last_name, ids, total_fees_paid, number_of_tickets
FROM charged
JOIN (SELECT first_name, last_name, count(DISTINCT person_id) AS ids FROM named GROUP BY ALL)
    USING (first_name, last_name)
QUALIFY rank <= 10
