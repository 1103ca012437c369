SELECT 'officer' AS relationship, count(*) AS total_keys,
    count(*) FILTER (officer_id IN (SELECT id FROM officers)) AS valid_keys,
    total_keys - valid_keys AS missing_keys
FROM (SELECT DISTINCT officer_id FROM tickets)
UNION ALL
SELECT 'plate', count(*) AS total_keys,
    count(*) FILTER (license_plate IN (SELECT license_plate FROM automobiles)) AS valid_keys,
    total_keys - valid_keys
FROM (SELECT DISTINCT license_plate FROM tickets)
