SELECT first_name, last_name, count(DISTINCT id) AS ids,
    count(DISTINCT date_of_birth) AS birth_dates, min(id) AS first_id
FROM person_details
WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY ALL HAVING ids > 1
