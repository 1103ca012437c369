-- input_tickets = batch_tickets
SELECT year(day)::INT AS year, month(day)::INT AS month, count(*) AS ticket_count,
    sum(fee)::BIGINT AS total_fees
FROM valid
GROUP BY ALL
