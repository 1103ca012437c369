SELECT DISTINCT * EXCLUDE (delivered_at) FROM tickets
