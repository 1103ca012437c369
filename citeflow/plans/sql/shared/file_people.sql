SELECT * REPLACE (
    CASE WHEN regexp_full_match(date_of_birth, '\d{4}-\d\d-\d\d')
         THEN TRY_CAST(date_of_birth AS DATE) END AS date_of_birth)
FROM raw_people
