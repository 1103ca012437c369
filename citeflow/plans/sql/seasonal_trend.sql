SELECT strftime(day, '%b') AS month, month(day)::INT AS month_num, count(*) AS ticket_count
FROM valid
GROUP BY ALL
