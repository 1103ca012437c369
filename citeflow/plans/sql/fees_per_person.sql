SELECT * FROM owner_fees
