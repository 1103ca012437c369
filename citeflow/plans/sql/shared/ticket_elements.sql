SELECT file_name, unnest(elements) AS e FROM ticket_documents WHERE is_input
