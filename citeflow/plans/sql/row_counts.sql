SELECT 'tickets' AS table_name, count(*) AS row_count FROM tickets
UNION ALL
SELECT 'people', count(*) FROM people
UNION ALL
SELECT 'automobiles', count(*) FROM automobiles
