SELECT year, month, ticket_count FROM month_counts
