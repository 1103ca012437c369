SELECT id, ticket_time, issued_at, year(day)::INT AS year, month(day)::INT AS month,
    strftime(day, '%b') AS month_name, year(day)::VARCHAR || month(day)::VARCHAR AS year_month
FROM checked
