SELECT file_name, c[1] AS person_id, c[2] AS license_plate, c[3] AS vin, c[4] AS color, c[5] AS year
FROM (
    SELECT file_name, list_transform(['person_id', 'license_plate', 'vin', 'color', 'year'], lambda tag:
        CASE WHEN contains(element, '<' || tag || '/>') THEN ''
             ELSE regexp_extract_all(element, '<' || tag || '>([^<]*)</', 1)[1]
                 .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
                 .replace('&apos;', '''').replace('&amp;', '&') END) AS c
    FROM (
        SELECT file_name, unnest(regexp_extract_all(content, '(?s)<automobile>.*?</automobile>')) AS element
        FROM automobile_files WHERE file_name GLOB '*_automobiles_*.xml'
    )
)
