SELECT position::INT AS position, column_name, count(*) AS files
FROM (SELECT generate_subscripts(names, 1) AS position, unnest(names) AS column_name FROM people_headers)
GROUP BY ALL
