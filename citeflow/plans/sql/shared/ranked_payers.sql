SELECT row_number() OVER (ORDER BY total_fees_paid DESC, person_id, first_name, last_name)::INT AS rank, *
FROM owner_fees
QUALIFY rank <= 10
