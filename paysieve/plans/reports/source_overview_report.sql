SELECT dataset, count(id) AS transaction_count,
    coalesce(sum(is_fraud), 0)::BIGINT AS fraud_count, avg(is_fraud) * 100 AS fraud_rate,
    coalesce(sum(amount), 0) AS total_amount, avg(amount) AS avg_amount,
    coalesce(string_agg(DISTINCT data_source, ', ' ORDER BY data_source), '') AS sources,
    min(processed_timestamp) AS first_processed, max(processed_timestamp) AS last_processed
FROM (VALUES ('Combined'), ('kaggle_fraud'), ('bank_sim')) AS datasets (dataset)
LEFT JOIN dataset_rows USING (dataset)
GROUP BY dataset
