-- Each transaction's time text and its UTC instant (null when not a valid ISO-8601 time with offset).
SELECT TransactionId, TransactionStartTime, ts AS TransactionTime FROM {{typed_transactions}} t
