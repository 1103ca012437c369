WITH marked AS (
    SELECT *, issued_at - lag(issued_at) OVER (PARTITION BY officer_id ORDER BY issued_at)
        > INTERVAL 2 HOUR AS starts_shift
    FROM dated WHERE has_clock
)
SELECT officer_id, min(issued_at) AS shift_start, max(issued_at) AS shift_end,
    count(*) AS tickets, sum(fee)::BIGINT AS total_fees
FROM (
    SELECT *, count(*) FILTER (starts_shift) OVER (PARTITION BY officer_id ORDER BY issued_at) AS shift
    FROM marked
)
GROUP BY officer_id, shift
