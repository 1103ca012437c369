SELECT error_type, count(*) AS error_count
FROM (SELECT unnest(string_split(validation_errors, ', ')) AS error_type FROM rejects)
GROUP BY ALL
