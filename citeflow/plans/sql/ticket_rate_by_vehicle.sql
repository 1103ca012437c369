WITH vehicles AS (
    SELECT DISTINCT license_plate, lower(trim(color, ' ')) AS color,
        CASE WHEN year BETWEEN 1900 AND 2025 THEN (year // 10 * 10)::INT END AS decade
    FROM automobiles WHERE license_plate IS NOT NULL
)
SELECT decade, color, count(DISTINCT license_plate) AS plates,
    count(DISTINCT license_plate) FILTER (fee IS NOT NULL) AS ticketed_plates,
    count(fee) AS tickets, tickets / plates AS tickets_per_plate
FROM vehicles LEFT JOIN valid USING (license_plate)
GROUP BY decade, color
