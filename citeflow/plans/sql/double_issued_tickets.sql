WITH stops AS (
    SELECT license_plate, id, epoch_us(min(issued_at)) AS micros
    FROM checked WHERE has_clock AND id IS NOT NULL AND license_plate IS NOT NULL
    GROUP BY ALL
)
SELECT license_plate, id, lag(id) OVER w AS previous_id,
    (micros - lag(micros) OVER w) // 1000000 AS gap_seconds
FROM stops
WINDOW w AS (PARTITION BY license_plate ORDER BY micros, id)
QUALIFY micros - lag(micros) OVER w <= 600000000
