SELECT file_name, is_input, document IS NOT NULL AS is_object,
    CASE WHEN json_type(document, '$.speeding_tickets') = 'ARRAY'
         THEN json_extract(document, '$.speeding_tickets[*]') END AS elements
FROM (
    SELECT file_name, file_name GLOB '*speeding_tickets_*.json' AS is_input,
        CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') THEN content END AS document
    FROM ticket_files
)
