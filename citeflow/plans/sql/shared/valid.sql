SELECT * FROM checked WHERE is_valid
