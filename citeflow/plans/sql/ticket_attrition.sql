SELECT 'raw' AS stage, count(*) AS tickets, coalesce(sum(fee), 0)::BIGINT AS fees FROM checked
UNION ALL
SELECT 'valid', count(*), coalesce(sum(fee), 0)::BIGINT FROM valid
UNION ALL
SELECT 'dated', count(*), coalesce(sum(fee), 0)::BIGINT FROM dated
UNION ALL
SELECT 'known_officer', count(*), coalesce(sum(fee), 0)::BIGINT FROM valid
WHERE officer_id IN (SELECT id FROM officers)
UNION ALL
SELECT 'registered_plate', count(*), coalesce(sum(fee), 0)::BIGINT FROM valid
WHERE license_plate IN (SELECT license_plate FROM automobiles)
UNION ALL
SELECT 'known_owner', count(*), coalesce(sum(fee), 0)::BIGINT FROM valid
WHERE license_plate IN (SELECT license_plate FROM automobiles JOIN people ON id = person_id)
