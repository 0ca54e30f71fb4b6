SELECT count(*) AS transaction_count,
    count(*) FILTER (data_source = 'kaggle_fraud') AS card_count,
    count(*) FILTER (data_source = 'bank_sim') AS bank_count,
    coalesce(sum(is_fraud), 0)::BIGINT AS fraud_count, avg(is_fraud) * 100 AS fraud_rate
FROM stored_transactions
