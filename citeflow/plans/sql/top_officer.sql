SELECT * FROM officer_counts ORDER BY ticket_count DESC, officer_id, first_name, last_name LIMIT 1
