SELECT record_id, transaction_time, transaction_amount, is_fraud, data_source
FROM both_feeds
WHERE data_source = 'kaggle_fraud'
ORDER BY record_id
LIMIT 50000
