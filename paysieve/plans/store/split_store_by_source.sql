SELECT id, transaction_time, transaction_amount, is_fraud, data_source, processed_timestamp
FROM stored_transactions
WHERE data_source = 'bank_sim'
