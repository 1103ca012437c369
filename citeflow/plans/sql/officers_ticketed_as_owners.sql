SELECT person_id, count(*) AS tickets_received, sum(fee)::BIGINT AS total_fees,
    count(*) FILTER (officer_id = person_id) AS self_issued,
    rank() OVER (ORDER BY count(*) DESC)::INT AS rank
FROM valid JOIN owners USING (license_plate)
WHERE person_id IN (SELECT id FROM officers)
GROUP BY person_id
