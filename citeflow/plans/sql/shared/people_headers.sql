SELECT file_name,
    list_transform(fields, lambda f: regexp_replace(replace(f, '"', ''), '^\s+|\s+$', '', 'g')) AS names
FROM people_lines
WHERE is_header
