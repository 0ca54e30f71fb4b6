SELECT sink, is_fraud, data_source, count(*) AS transaction_count, sum(transaction_amount) AS total_amount
FROM (SELECT unnest(['store', 'monitor']) AS sink, * FROM read_messages)
GROUP BY ALL
