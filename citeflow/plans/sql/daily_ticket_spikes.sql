WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated
), counts AS (
    SELECT day, count(fee) AS ticket_count FROM days LEFT JOIN dated USING (day) GROUP BY ALL
), baselines AS (
    SELECT *, CASE WHEN count(*) OVER w = 28 THEN sum(ticket_count) OVER w END AS total,
        28 * sum(ticket_count * ticket_count) OVER w - total * total AS spread
    FROM counts
    WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT day, ticket_count, total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_stddev,
    coalesce(28 * ticket_count - total > 3 * sqrt(spread), false) AS is_spike
FROM baselines
