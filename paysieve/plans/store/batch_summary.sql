WITH batches AS (
    SELECT processed_timestamp, is_fraud, data_source, min(id) AS id, sum(amount) AS total_amount,
        count(*) FILTER (isfinite(transaction_time)) AS transaction_count,
        avg(fraud_score) FILTER (isfinite(fraud_score)) AS avg_fraud_score
    FROM detail_rows
    GROUP BY ALL)
SELECT id, is_fraud, data_source, total_amount, transaction_count, avg_fraud_score,
    if(processed_timestamp IS NULL, NULL, dense_rank() OVER (ORDER BY processed_timestamp NULLS LAST) - 1) AS batch_id,
    processed_timestamp
FROM batches
