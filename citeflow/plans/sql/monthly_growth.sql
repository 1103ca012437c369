WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS first_day
    FROM dated
), counts AS (
    SELECT year(first_day)::INT AS year, month(first_day)::INT AS month, count(day) AS ticket_count
    FROM months LEFT JOIN dated ON date_trunc('month', day) = first_day
    GROUP BY ALL
)
SELECT *,
    ticket_count / nullif(lag(ticket_count) OVER (ORDER BY year, month), 0) AS month_ratio,
    ticket_count / nullif(lag(ticket_count, 12) OVER (ORDER BY year, month), 0) AS year_ratio,
    sum(ticket_count) OVER (PARTITION BY year ORDER BY month)::BIGINT AS year_to_date
FROM counts
