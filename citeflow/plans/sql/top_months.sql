SELECT row_number() OVER (ORDER BY ticket_count DESC, year, month)::INT AS rank, *
FROM month_counts
QUALIFY rank <= 3
