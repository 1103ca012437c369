-- input_tickets = deliveries
WITH versions AS (
    SELECT *, seniority = min(seniority) FILTER (is_loaded) OVER (PARTITION BY id) AS counted_before,
        seniority = 1 AS counts_after
    FROM checked
)
SELECT year(day)::INT AS year, month(day)::INT AS month,
    count(*) FILTER (counted_before) AS tickets_before,
    coalesce(sum(fee) FILTER (counted_before), 0)::BIGINT AS fees_before,
    count(*) FILTER (counts_after) AS tickets_after,
    coalesce(sum(fee) FILTER (counts_after), 0)::BIGINT AS fees_after
FROM versions
WHERE (counted_before OR counts_after) AND is_valid AND day IS NOT NULL
GROUP BY ALL
