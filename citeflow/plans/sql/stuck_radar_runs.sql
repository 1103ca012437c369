WITH stops AS (
    SELECT DISTINCT officer_id, issued_at, id, recorded_mph_over_limit AS reading
    FROM checked
    WHERE has_clock AND id IS NOT NULL AND officer_id IS NOT NULL AND recorded_mph_over_limit IS NOT NULL
)
SELECT officer_id, reading, min(issued_at) AS run_start, max(issued_at) AS run_end, count(*) AS tickets
FROM (
    SELECT *, row_number() OVER (PARTITION BY officer_id ORDER BY issued_at, id, reading)
        - row_number() OVER (PARTITION BY officer_id, reading ORDER BY issued_at, id) AS run
    FROM stops
)
GROUP BY officer_id, reading, run HAVING count(*) >= 5
