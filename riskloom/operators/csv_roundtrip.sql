-- Every transaction, unchanged.
SELECT * FROM transactions
