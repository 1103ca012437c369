WITH RECURSIVE linked AS (
    SELECT a.id, b.id AS other
    FROM person_details a JOIN person_details b USING (date_of_birth)
    WHERE (a.first_name = b.first_name AND a.last_name = b.last_name) OR a.phone = b.phone
), reached AS (
    SELECT id, id AS other FROM person_details
    UNION
    SELECT reached.id, linked.other FROM reached JOIN linked ON linked.id = reached.other
)
SELECT id, min(other) AS citizen_id, count(*) AS ids FROM reached GROUP BY id
