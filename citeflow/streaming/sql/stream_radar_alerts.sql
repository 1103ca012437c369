SELECT officer_id, period_start, count(*) AS tickets, count(*) FILTER (NOT is_plausible) AS bad_readings
FROM (
    SELECT *, date_trunc('day', delivered_at) - to_days(unnest(range(7))::INT) AS period_start
    FROM checked WHERE officer_id IS NOT NULL
)
GROUP BY ALL HAVING tickets >= 5 AND 2 * bad_readings > tickets
