SELECT batch_id, is_fraud, data_source, count(*) AS transaction_count, sum(transaction_amount) AS total_amount
FROM (SELECT *, dense_rank() OVER (ORDER BY timezone('UTC', sent_at)::DATE) - 1 AS batch_id FROM read_messages)
GROUP BY ALL
