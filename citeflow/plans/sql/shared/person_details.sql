SELECT id, date_of_birth,
    lower(trim(first_name, ' ')) AS first_name,
    lower(trim(last_name, ' ')) AS last_name,
    nullif(lower(trim(address, ' ')), '') AS address,
    CASE WHEN regexp_matches(phone_number, '[1-9]')
         THEN regexp_replace(phone_number, '[^0-9]', '', 'g') END AS phone
FROM people
WHERE id IS NOT NULL
