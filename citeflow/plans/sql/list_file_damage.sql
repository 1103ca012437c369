-- Holds for vehicle files without comments or attributes, where only a bare ampersand spoils an element.
SELECT source, file_name, fault, sum(found)::BIGINT AS occurrences
FROM (
    SELECT 'people' AS source, file_name, if(len(fields) < 9, 'short line', 'long line') AS fault, 1 AS found
    FROM people_lines WHERE NOT is_header AND len(fields) <> 9
    UNION ALL
    SELECT 'people', file_name, 'bad birth date', 1 FROM raw_people
    WHERE NOT regexp_full_match(date_of_birth, '\d{4}-\d\d-\d\d')
        OR (date_of_birth IS NOT NULL AND TRY_CAST(date_of_birth AS DATE) IS NULL)
    UNION ALL
    SELECT 'tickets', file_name, 'corrupt file', 1 FROM ticket_documents WHERE is_input AND NOT is_object
    UNION ALL
    SELECT 'tickets', file_name, 'mistyped value',
        len(list_filter(json_type(e, ['$.recorded_mph_over_limit', '$.speed_limit']),
            lambda kind: kind NOT IN ('NULL', 'BIGINT', 'UBIGINT')))
        + len(list_filter(json_type(e, ['$.school_zone_ind', '$.work_zone_ind']),
            lambda kind: kind NOT IN ('NULL', 'BOOLEAN')))
    FROM ticket_elements
    UNION ALL
    SELECT 'automobiles', file_name, 'bad year', 1 FROM raw_automobiles
    WHERE year <> '' AND (NOT regexp_full_match(year, '\s*[+-]?\d+\s*') OR TRY_CAST(year AS BIGINT) IS NULL)
    UNION ALL
    SELECT 'automobiles', file_name, unnest(['unfinished file', 'unfinished element', 'malformed element']),
        unnest([
            (NOT regexp_matches(content, '</automobiles\s*>|<automobiles\s*/>'))::BIGINT,
            len(regexp_extract_all(content, '<automobile>')) - len(elements),
            len(list_filter(elements, lambda element: regexp_matches(element, '&[^;]*<')))])
    FROM (
        SELECT *, regexp_extract_all(content, '(?s)<automobile>.*?</automobile>') AS elements
        FROM automobile_files WHERE file_name GLOB '*_automobiles_*.xml'
    )
)
GROUP BY ALL HAVING occurrences > 0
