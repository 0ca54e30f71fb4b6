SELECT DISTINCT ON (body) transaction_time, transaction_amount, is_fraud, data_source
FROM read_messages
WHERE body IS NOT NULL
