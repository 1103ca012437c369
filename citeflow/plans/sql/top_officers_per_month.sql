SELECT *, rank() OVER (PARTITION BY year, month ORDER BY ticket_count DESC)::INT AS rank,
    ticket_count / sum(ticket_count) OVER (PARTITION BY year, month) AS share
FROM (
    SELECT year(day)::INT AS year, month(day)::INT AS month, officer_id, count(*) AS ticket_count
    FROM dated WHERE officer_id IN (SELECT id FROM officers)
    GROUP BY ALL
)
QUALIFY rank <= 3
