WITH reported AS (
    SELECT person_id, sum(total_fees_paid)::BIGINT AS reported_fees FROM owner_fees GROUP BY ALL
), single AS (
    SELECT person_id, sum(fee)::BIGINT AS single_fees
    FROM valid JOIN owners USING (license_plate) GROUP BY ALL
)
SELECT person_id, (SELECT count(*) FROM people WHERE id = person_id) AS people_rows,
    reported_fees, single_fees, reported_fees - single_fees AS excess_fees
FROM reported JOIN single USING (person_id)
WHERE reported_fees > single_fees
