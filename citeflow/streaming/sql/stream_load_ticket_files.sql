-- input_tickets = file_tickets
SELECT file_name, count(*) FILTER (is_valid) AS valid_tickets,
    count(*) FILTER (NOT is_valid) AS invalid_tickets
FROM checked
GROUP BY ALL
