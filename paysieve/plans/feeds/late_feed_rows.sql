SELECT data_source, record_id,
    (max(transaction_time) OVER arrival - transaction_time) * if(data_source = 'bank_sim', 3600, 1) AS lateness_s,
    is_fraud
FROM both_feeds
WINDOW arrival AS (PARTITION BY data_source ORDER BY record_id)
QUALIFY lateness_s > 3600
