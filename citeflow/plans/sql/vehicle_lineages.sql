WITH RECURSIVE pairs AS (
    SELECT DISTINCT license_plate, vin FROM automobiles
    WHERE license_plate IS NOT NULL AND vin IS NOT NULL
), reached AS (
    SELECT vin, vin AS other FROM pairs
    UNION
    SELECT reached.vin, b.vin
    FROM reached JOIN pairs a ON a.vin = other JOIN pairs b USING (license_plate)
), traced AS (
    SELECT * FROM pairs JOIN (SELECT vin, min(other) AS lineage_vin FROM reached GROUP BY vin) USING (vin)
)
SELECT *, count(DISTINCT license_plate) OVER w AS plates, count(DISTINCT vin) OVER w AS vins
FROM traced
WINDOW w AS (PARTITION BY lineage_vin)
