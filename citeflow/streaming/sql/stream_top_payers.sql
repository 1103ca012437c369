-- input_tickets = batch_tickets
SELECT * FROM ranked_payers
