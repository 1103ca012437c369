WITH candidates AS (
    SELECT *, (first_name, last_name, sex, address, phone_number, profession, company, date_of_birth) AS details,
        row_number() OVER (PARTITION BY id ORDER BY file_name DESC, first_name DESC, last_name DESC,
            sex DESC, address DESC, phone_number DESC, profession DESC, company DESC,
            date_of_birth DESC) AS place
    FROM (SELECT * FROM people UNION ALL BY NAME SELECT * FROM file_people)
    WHERE id IS NOT NULL
), stored AS (
    SELECT id, arg_min(details, place) AS stored_details FROM candidates WHERE file_name IS NULL GROUP BY id
)
SELECT * EXCLUDE (file_name, details, place, stored_details),
    CASE WHEN stored_details IS NULL THEN 'inserted'
         WHEN stored_details IS DISTINCT FROM details THEN 'updated' ELSE 'unchanged' END AS change
FROM candidates LEFT JOIN stored USING (id)
WHERE place = 1
