WITH RECURSIVE linked AS (
    SELECT a.id, b.id AS other FROM person_details a JOIN person_details b USING (address)
    UNION
    SELECT a.id, b.id FROM person_details a JOIN person_details b USING (phone)
), reached AS (
    SELECT id, id AS other FROM person_details
    UNION
    SELECT reached.id, linked.other FROM reached JOIN linked ON linked.id = reached.other
), homes AS (
    SELECT id AS person_id, min(other) AS household_id, count(*) AS members FROM reached GROUP BY id
)
SELECT household_id, members, count(fee) AS tickets, coalesce(sum(fee), 0)::BIGINT AS total_fees
FROM (SELECT DISTINCT household_id, members, license_plate FROM homes LEFT JOIN owners USING (person_id))
LEFT JOIN valid USING (license_plate)
GROUP BY household_id, members
