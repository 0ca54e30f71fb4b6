SELECT msg_partition, msg_offset, transaction_time, transaction_amount, is_fraud, data_source FROM read_messages
