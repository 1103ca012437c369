WITH placed AS (
    SELECT sum(fee) AS fees,
        10 * (row_number() OVER (ORDER BY sum(fee) DESC, person_id) - 1) // count(*) OVER () + 1 AS decile
    FROM valid JOIN owners USING (license_plate)
    GROUP BY person_id
)
SELECT decile::INT AS decile, count(*) AS owners, sum(fees)::BIGINT AS total_fees,
    sum(fees) / sum(sum(fees)) OVER () AS share,
    sum(sum(fees)) OVER (ORDER BY placed.decile) / sum(sum(fees)) OVER () AS cumulative_share
FROM placed
GROUP BY placed.decile
