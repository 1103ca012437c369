SELECT * FROM officer_counts
