-- The complete objects in the ticket arrays of unfinished files, put together again from their tokens.
WITH tokens AS (
    SELECT file_name, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_name, regexp_extract_all(content, '"(?:[^"\\]|\\.)*"?|[\[\]{},]|[^"\[\]{},]+') AS found
        FROM ticket_files WHERE file_name GLOB '*speeding_tickets_*.json' AND NOT json_valid(content)
    )
), nested AS (
    SELECT *, sum((token IN ('[', '{'))::INT - (token IN (']', '}'))::INT)
        OVER (PARTITION BY file_name ORDER BY place) AS depth
    FROM tokens
), keyed AS (
    SELECT *, last(CASE WHEN depth = 1 AND token LIKE '"%' THEN token END IGNORE NULLS) OVER so_far AS key,
        last(CASE WHEN depth = 2 AND token IN ('[', '{') THEN token END IGNORE NULLS) OVER so_far AS container
    FROM nested WINDOW so_far AS (PARTITION BY file_name ORDER BY place)
    QUALIFY NOT bool_or(depth = 0 AND token IN (']', '}')) OVER (PARTITION BY file_name)
), placed AS (
    SELECT *, 1 + count(*) FILTER (depth = 2 AND token = ',') OVER (PARTITION BY file_name ORDER BY place) AS position
    FROM keyed WHERE key = '"speeding_tickets"' AND container = '['
)
SELECT file_name, position, string_agg(token, '' ORDER BY place) AS e
FROM placed WHERE depth > 2 OR depth = 2 AND token = '}'
GROUP BY ALL HAVING bool_or(depth = 2)
