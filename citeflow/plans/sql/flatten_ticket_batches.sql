SELECT * EXCLUDE (delivered_at) FROM batch_tickets
