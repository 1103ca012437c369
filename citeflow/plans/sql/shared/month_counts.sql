SELECT year(day)::VARCHAR || month(day)::VARCHAR AS year_month,
    year(day)::INT AS year, month(day)::INT AS month, count(*) AS ticket_count
FROM valid
GROUP BY ALL
