SELECT * EXCLUDE (delivered_at) FROM tickets WHERE officer_id IN (SELECT id FROM officers)
