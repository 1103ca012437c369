-- input_tickets = loaded_and_later
SELECT year(first_day)::INT AS year, month(first_day)::INT AS month, count(*) AS tickets,
    avg((lag <= 1)::INT) AS within_a_day, avg((lag <= 7)::INT) AS within_a_week,
    avg((lag <= 30)::INT) AS within_thirty_days, max(lag)::INT AS longest_lag_days
FROM (
    SELECT min(day) AS first_day, min(delivered_at)::DATE - min(day) AS lag FROM dated GROUP BY id
)
GROUP BY ALL
