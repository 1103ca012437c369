SELECT 'people' AS table_name,
    unnest(['missing_id', 'missing_name', 'missing_birth_date', 'future_birth_date']) AS rule,
    unnest([
        count(*) FILTER (id IS NULL),
        count(*) FILTER (first_name IS NULL OR last_name IS NULL),
        count(*) FILTER (date_of_birth IS NULL),
        count(*) FILTER (date_of_birth > DATE '2024-06-30')]) AS failing_rows,
    count(*) AS total_rows
FROM people
UNION ALL
SELECT 'automobiles',
    unnest(['missing_owner', 'missing_plate', 'bad_vin', 'bad_year']),
    unnest([
        count(*) FILTER (person_id IS NULL),
        count(*) FILTER (license_plate IS NULL),
        count(*) FILTER (vin IS NULL OR length(vin) <> 17),
        count(*) FILTER (year IS NULL OR year NOT BETWEEN 1900 AND 2025)]),
    count(*)
FROM automobiles
