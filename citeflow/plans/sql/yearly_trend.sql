SELECT year(day)::INT AS year, count(*) AS ticket_count FROM valid GROUP BY ALL
