WITH disputed AS (
    SELECT license_plate, count(DISTINCT person_id) AS owners, count(DISTINCT vin) AS vins
    FROM automobiles WHERE license_plate IS NOT NULL
    GROUP BY ALL HAVING owners > 1
)
SELECT license_plate, owners, vins, count(fee) AS tickets, coalesce(sum(fee), 0)::BIGINT AS fees,
    fees * (owners - 1) AS overcharged_fees
FROM disputed LEFT JOIN valid USING (license_plate)
GROUP BY license_plate, owners, vins
