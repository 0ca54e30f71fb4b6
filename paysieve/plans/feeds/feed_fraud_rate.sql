SELECT data_source, count(record_id) AS row_count, count(record_id) - count(is_fraud) AS unlabelled,
    coalesce(sum(is_fraud), 0)::BIGINT AS fraud_count, 100 * fraud_count / nullif(row_count, 0) AS fraud_rate
FROM (VALUES ('kaggle_fraud'), ('bank_sim')) AS feeds (data_source)
LEFT JOIN both_feeds USING (data_source)
GROUP BY data_source
