SELECT file_name, array_to_string(names, '|') AS header,
    header = 'id|first_name|last_name|sex|address|phone_number|profession|company|date_of_birth' AS header_ok,
    count(*) FILTER (NOT is_header) AS data_lines,
    count(*) FILTER (NOT is_header AND len(fields) < 9) AS short_lines,
    count(*) FILTER (NOT is_header AND len(fields) > 9) AS long_lines
FROM people_headers JOIN people_lines USING (file_name)
GROUP BY file_name, names
