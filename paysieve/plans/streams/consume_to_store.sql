SELECT transaction_time, transaction_amount, is_fraud, data_source FROM read_messages
