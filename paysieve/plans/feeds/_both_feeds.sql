-- Both loaded feeds in the standard shape.
SELECT 'kaggle_fraud' AS data_source, record_id, if(isfinite(elapsed_s), elapsed_s, NULL) AS transaction_time,
    if(isfinite(amount), amount, NULL) AS transaction_amount, is_fraud
FROM card_feed
UNION ALL
SELECT 'bank_sim', record_id, step, if(isfinite(amount), amount, NULL), is_fraud
FROM bank_feed
