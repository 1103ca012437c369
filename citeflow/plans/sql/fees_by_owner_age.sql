WITH aged AS (
    SELECT person_id, fee,
        year(day) - year(born) - (strftime(day, '%m-%d') < strftime(born, '%m-%d'))::INT AS age
    FROM dated JOIN owners USING (license_plate)
    LEFT JOIN (SELECT id AS person_id, min(date_of_birth) AS born FROM people GROUP BY ALL) USING (person_id)
)
SELECT CASE WHEN age >= 65 THEN '65+' WHEN age >= 25 THEN '25-64' WHEN age >= 18 THEN '18-24'
            WHEN age >= 0 THEN 'under 18' ELSE 'unknown' END AS age_band,
    count(DISTINCT person_id) AS owners, count(*) AS tickets, sum(fee)::BIGINT AS total_fees
FROM aged
GROUP BY ALL
