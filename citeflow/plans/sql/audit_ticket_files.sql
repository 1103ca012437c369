SELECT file_name,
    CASE WHEN NOT is_input THEN 'skipped' WHEN NOT is_object THEN 'corrupt'
         WHEN len(elements) > 0 THEN 'loaded' ELSE 'empty' END AS status,
    CASE WHEN status = 'loaded' THEN len(elements) ELSE 0 END AS ticket_count
FROM ticket_documents
