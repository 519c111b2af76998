SELECT DISTINCT transaction_type FROM entries
