SELECT * FROM month_counts
