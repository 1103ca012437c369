SELECT file_name, f[1] AS id, f[2] AS first_name, f[3] AS last_name, f[4] AS sex, f[5] AS address,
    f[6] AS phone_number, f[7] AS profession, f[8] AS company, f[9] AS date_of_birth
FROM (
    SELECT file_name,
        list_transform(fields, lambda f: nullif(regexp_replace(f, '^"(.*)"$', '\1'), '')) AS f
    FROM people_lines WHERE NOT is_header
)
