SELECT * FROM ranked_payers
