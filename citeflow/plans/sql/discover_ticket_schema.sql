WITH RECURSIVE nodes(file_name, path, node) AS (
    SELECT file_name, '', content::JSON
    FROM ticket_files SEMI JOIN (SELECT * FROM ticket_documents WHERE is_input AND is_object) USING (file_name)
    UNION ALL
    SELECT file_name, parent.path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key),
        coalesce(child.value, 'null')
    FROM nodes parent, json_each(node) child WHERE json_type(node) IN ('ARRAY', 'OBJECT')
), typed AS (
    SELECT file_name, path[2:] AS path,
        CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
             WHEN json_type(node) LIKE '%BIGINT' AND TRY_CAST(node::VARCHAR AS BIGINT) IS NOT NULL THEN 'integer'
             WHEN json_type(node) IN ('UBIGINT', 'DOUBLE') THEN 'number'
             ELSE lower(json_type(node)) END AS json_type
    FROM nodes WHERE path != ''
), declared(path, expected) AS (
    VALUES ('speeding_tickets', 'array'), ('speeding_tickets[]', 'object'),
        ('speeding_tickets[].id', 'string'), ('speeding_tickets[].license_plate', 'string'),
        ('speeding_tickets[].officer_id', 'string'), ('speeding_tickets[].recorded_mph_over_limit', 'integer'),
        ('speeding_tickets[].school_zone_ind', 'boolean'), ('speeding_tickets[].speed_limit', 'integer'),
        ('speeding_tickets[].ticket_time', 'string'), ('speeding_tickets[].work_zone_ind', 'boolean')
)
SELECT path, json_type,
    CASE WHEN expected IS NULL THEN 'undeclared'
         WHEN json_type IN ('null', expected) THEN 'ok' ELSE 'mistyped' END AS status,
    count(*) AS occurrences, count(DISTINCT file_name) AS files, min(file_name) AS first_file
FROM typed LEFT JOIN declared USING (path)
GROUP BY ALL
