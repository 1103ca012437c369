-- The header and the non-blank lines, split into fields that still have their quotes.
SELECT file_name, number = 1 AS is_header,
    regexp_extract_all('|' || line, '\|((?:[^|"]|"[^"]*"?)*)', 1) AS fields
FROM (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (
        SELECT file_name, regexp_split_to_array(content, '\r?\n') AS lines
        FROM people_files WHERE file_name GLOB '*_people_*.csv'
    )
)
WHERE number = 1 OR regexp_matches(line, '\S')
