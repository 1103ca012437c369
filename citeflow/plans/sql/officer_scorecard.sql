SELECT officer_id, count(fee) AS tickets,
    count(*) FILTER (is_valid) AS valid_tickets,
    count(*) FILTER (NOT is_plausible) AS bad_readings,
    coalesce(sum(fee) FILTER (is_valid), 0)::BIGINT AS total_fees,
    count(DISTINCT day) FILTER (is_valid) AS active_days,
    median(recorded_mph_over_limit) FILTER (is_valid AND is_plausible) AS median_mph
FROM (SELECT DISTINCT id AS officer_id FROM officers WHERE id IS NOT NULL)
LEFT JOIN checked USING (officer_id)
GROUP BY officer_id
