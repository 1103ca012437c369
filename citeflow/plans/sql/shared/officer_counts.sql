SELECT officer_id, first_name, last_name, count(*) AS ticket_count
FROM valid JOIN officers ON officers.id = officer_id
GROUP BY ALL
