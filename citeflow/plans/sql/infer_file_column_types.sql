WITH columns AS (
    SELECT 'people' AS source, unnest(['id', 'first_name', 'last_name', 'sex', 'address',
        'phone_number', 'profession', 'company', 'date_of_birth']) AS column_name
    UNION ALL
    SELECT 'automobiles', unnest(['person_id', 'license_plate', 'vin', 'color', 'year'])
), cells AS (
    UNPIVOT (SELECT * FROM raw_people) ON COLUMNS(* EXCLUDE (file_name)) INTO NAME column_name VALUE cell
    UNION ALL
    UNPIVOT (SELECT * FROM raw_automobiles) ON COLUMNS(* EXCLUDE (file_name)) INTO NAME column_name VALUE cell
)
SELECT source, column_name,
    count(*) FILTER (cell <> '') AS filled_values,
    count(*) FILTER (regexp_full_match(cell, '-?[0-9]{1,18}')) AS integer_values,
    count(*) FILTER (regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND TRY_CAST(cell AS DATE) IS NOT NULL) AS date_values,
    CASE WHEN filled_values = 0 THEN 'string' WHEN integer_values = filled_values THEN 'bigint'
         WHEN date_values = filled_values THEN 'date' ELSE 'string' END AS inferred_type
FROM columns LEFT JOIN cells USING (column_name)
GROUP BY source, column_name
