WITH sides AS (
    SELECT NULL AS period, recorded_mph_over_limit, speed_limit, school_zone_ind, work_zone_ind FROM tickets
    UNION ALL
    SELECT date_trunc('month', make_timestamp(epoch_us(delivered_at))),
        t.recorded_mph_over_limit, t.speed_limit, t.school_zone_ind, t.work_zone_ind
    FROM (SELECT delivered_at, unnest(speeding_tickets) AS t FROM ticket_batches)
    WHERE t IS NOT NULL AND delivered_at IS NOT NULL
), shares AS (
    SELECT period, field, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY period, field) AS share
    FROM (SELECT period, coalesce(COLUMNS(* EXCLUDE period)::VARCHAR, 'null') FROM sides)
    UNPIVOT (value FOR field IN (recorded_mph_over_limit, speed_limit, school_zone_ind, work_zone_ind))
    GROUP BY period, field, value
)
SELECT year(d.period)::INT AS year, month(d.period)::INT AS month, d.field, sum(d.n)::BIGINT AS tickets,
    sum(if(h.n IS NULL, d.n, 0))::BIGINT AS unseen_tickets,
    1 - sum(least(d.share, coalesce(h.share, 0))) AS distance, round(distance, 12) > 0.1 AS drifted
FROM shares d LEFT JOIN shares h ON h.period IS NULL AND h.field = d.field AND h.value = d.value
WHERE d.period IS NOT NULL AND EXISTS (SELECT * FROM tickets)
GROUP BY d.period, d.field
