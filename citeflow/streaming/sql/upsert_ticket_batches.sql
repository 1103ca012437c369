SELECT * EXCLUDE (is_loaded, seniority) FROM deliveries WHERE seniority = 1
