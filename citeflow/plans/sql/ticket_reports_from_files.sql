-- input_tickets = file_tickets
-- people = file_people
-- automobiles = file_automobiles
SELECT 1 AS question, row_number() OVER (ORDER BY ticket_count DESC, officer_id, first_name, last_name)::INT AS rank,
    officer_id AS subject, first_name, last_name, ticket_count AS tickets, NULL::BIGINT AS fees
FROM officer_counts QUALIFY rank = 1
UNION ALL
SELECT 2, row_number() OVER (ORDER BY ticket_count DESC, year, month)::INT AS rank,
    year_month, NULL, NULL, ticket_count, NULL
FROM month_counts QUALIFY rank <= 3
UNION ALL
SELECT 3, rank, person_id, first_name, last_name, number_of_tickets, total_fees_paid
FROM ranked_payers
